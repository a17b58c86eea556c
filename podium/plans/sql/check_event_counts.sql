SELECT edition_id, count(*) AS calculated, medal_event_count AS published
FROM edition_events JOIN editions USING (edition_id)
GROUP BY edition_id, medal_event_count
HAVING count(*) <> medal_event_count
