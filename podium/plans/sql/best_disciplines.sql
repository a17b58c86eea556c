WITH medal_list AS (
    SELECT m.*, coalesce(edition_year, 0) AS edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m LEFT JOIN editions USING (edition_id)
    WHERE country IS NOT NULL
)
SELECT m.season, discipline_id, discipline,
       count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (points > 0) AS total,
       sum(points)::BIGINT AS weighted
FROM medal_list m LEFT JOIN disciplines USING (discipline_id)
WHERE country = 'USA'
GROUP BY ALL
ORDER BY total DESC, m.season NULLS FIRST, discipline_id
