WITH awards AS (
    SELECT *, CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
)
SELECT discipline_id, participant, country, count(*) FILTER (medal = 'Gold') AS gold, count(*) AS total,
       sum(points)::BIGINT AS weighted,
       rank() OVER (PARTITION BY discipline_id ORDER BY sum(points) DESC)::INT AS weighted_rank
FROM awards LEFT JOIN countries ON country_id = country
WHERE participant IS NOT NULL AND NOT coalesce(starts_with(participant, country_name), false)
GROUP BY discipline_id, participant, country
QUALIFY weighted_rank <= 10
