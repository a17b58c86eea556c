WITH medal_list AS (
    SELECT m.*, coalesce(edition_year, 0) AS edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m LEFT JOIN editions USING (edition_id)
    WHERE country IS NOT NULL
)
SELECT m.season, discipline_id, discipline,
       count(*) FILTER (medal = 'Gold' AND country = 'USA')
           / nullif(count(*) FILTER (medal = 'Gold'), 0) AS gold_perc,
       count(*) FILTER (points > 0 AND country = 'USA') / nullif(count(*) FILTER (points > 0), 0) AS total_perc,
       sum(if(country = 'USA', points, 0)) / nullif(sum(points), 0) AS weighted_perc
FROM medal_list m LEFT JOIN disciplines USING (discipline_id)
WHERE m.season IS NOT NULL
GROUP BY ALL
ORDER BY total_perc DESC NULLS LAST, m.season, discipline_id
