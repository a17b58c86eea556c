SELECT edition_id, discipline_id, result_id, min(event_name) AS event_name, min(country) AS country,
       count(DISTINCT (medal, participant, country)) AS medals
FROM edition_event_medals
WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND result_id IS NOT NULL
GROUP BY edition_id, discipline_id, result_id
HAVING count(DISTINCT country) = 1 AND medals >= 3
