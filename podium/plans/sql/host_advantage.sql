WITH won AS (
    SELECT season, host_country AS held_by, country, count(*) AS n
    FROM edition_event_medals JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
    GROUP BY ALL
), hosts AS (
    SELECT season, host_country, count(DISTINCT edition_id) AS hosted
    FROM edition_event_medals JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND host_country IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT *, held_by IS NOT DISTINCT FROM host_country AS at_home, if(country = host_country, n, 0) AS own
    FROM hosts JOIN won USING (season)
)
SELECT season, host_country, hosted,
       sum(own) FILTER (at_home) / sum(n) FILTER (at_home) AS home_share,
       sum(own) FILTER (NOT at_home) / sum(n) FILTER (NOT at_home) AS away_share,
       home_share / nullif(away_share, 0) AS lift
FROM sides
GROUP BY season, host_country, hosted
