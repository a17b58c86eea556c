WITH awards AS (
    SELECT *, CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
), finishes AS (
    SELECT edition_id, discipline_id, result_id, country, max(points) AS best FROM awards GROUP BY ALL
)
SELECT discipline_id, a.country AS country_a, b.country AS country_b, count(*) AS meetings,
       count(*) FILTER (a.best > b.best) AS a_ahead, count(*) FILTER (a.best < b.best) AS b_ahead,
       count(*) FILTER (a.best = b.best) AS tied
FROM finishes a JOIN finishes b USING (edition_id, discipline_id, result_id)
WHERE a.country < b.country
GROUP BY ALL
