WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), weights (scheme, medal, worth) AS (
    VALUES ('7-4-2', 'Gold', 7), ('7-4-2', 'Silver', 4), ('7-4-2', 'Bronze', 2),
           ('3-2-1', 'Gold', 3), ('3-2-1', 'Silver', 2), ('3-2-1', 'Bronze', 1),
           ('5-3-1', 'Gold', 5), ('5-3-1', 'Silver', 3), ('5-3-1', 'Bronze', 1)
), ranked AS (
    SELECT scheme, edition_year, season, country, sum(worth)::BIGINT AS score,
           rank() OVER (PARTITION BY scheme, edition_year, season ORDER BY sum(worth) DESC)::INT AS scheme_rank
    FROM dated_awards JOIN weights USING (medal)
    GROUP BY scheme, edition_year, season, country
)
SELECT r.*, standard.scheme_rank - r.scheme_rank AS places_gained
FROM ranked r JOIN ranked standard USING (edition_year, season, country)
WHERE standard.scheme = '7-4-2'
