SELECT edition_id, count(*) AS calculated, discipline_count AS published
FROM edition_disciplines JOIN editions USING (edition_id)
GROUP BY edition_id, discipline_count
HAVING count(*) <> discipline_count
