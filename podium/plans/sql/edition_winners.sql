WITH awards AS (
    SELECT *, CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
), scores AS (
    SELECT edition_id, country, sum(points)::BIGINT AS score FROM awards GROUP BY ALL
), tables AS (
    SELECT edition_id, list(country ORDER BY score DESC, country) AS codes, list(score ORDER BY score DESC) AS points
    FROM scores
    GROUP BY ALL
)
SELECT edition_id, codes[1] AS winner, points[1] AS weighted, codes[2] AS runner_up, points[1] - points[2] AS margin,
       len([score FOR score IN points IF score = points[1]]) AS tied_leaders
FROM tables
