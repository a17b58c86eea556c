WITH medal_list AS (
    SELECT m.*, coalesce(edition_year, 0) AS edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m LEFT JOIN editions USING (edition_id)
    WHERE country IS NOT NULL
), scores AS (
    SELECT edition_year, season, coalesce(country_group_id, country) AS country_group_id,
           count(DISTINCT country) AS member_codes,
           count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (points > 0) AS total,
           sum(points)::BIGINT AS weighted
    FROM medal_list LEFT JOIN countries ON country_id = country
    GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (PARTITION BY edition_year, season ORDER BY weighted DESC)::INT AS weighted_rank FROM scores
