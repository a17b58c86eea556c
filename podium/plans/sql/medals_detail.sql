SELECT edition_year, e.season, discipline_id, discipline, event_name, gender, medal, country, participant
FROM edition_event_medals LEFT JOIN editions e USING (edition_id) LEFT JOIN disciplines USING (discipline_id)
WHERE country IS NOT NULL
