WITH awards AS (
    SELECT *, CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
), levels AS (
    SELECT CASE grouping(sport_id, discipline_id, gender)
                WHEN 7 THEN 'country' WHEN 3 THEN 'sport' WHEN 1 THEN 'discipline' ELSE 'gender' END AS grain,
           country, sport_id, discipline_id, gender,
           count(*) FILTER (medal = 'Gold') AS gold,
           count(*) FILTER (medal = 'Silver') AS silver,
           count(*) FILTER (medal = 'Bronze') AS bronze,
           count(*) AS total, sum(points)::BIGINT AS weighted
    FROM awards LEFT JOIN disciplines USING (discipline_id)
    GROUP BY country, ROLLUP (sport_id, discipline_id, gender)
)
SELECT *, total / CASE grain
           WHEN 'sport' THEN max(total) OVER (PARTITION BY country)
           WHEN 'discipline' THEN max(total) FILTER (grain = 'sport') OVER (PARTITION BY country, sport_id)
           WHEN 'gender' THEN max(total) OVER (PARTITION BY country, discipline_id) END AS parent_share
FROM levels
