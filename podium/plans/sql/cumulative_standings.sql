WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), won AS (
    SELECT season, edition_year, country, count(*) AS n FROM dated_awards GROUP BY ALL
), running AS (
    SELECT y.season, y.edition_year, country, sum(if(won.edition_year = y.edition_year, n, 0))::BIGINT AS medals,
           sum(n)::BIGINT AS running_total,
           rank() OVER (PARTITION BY y.season, y.edition_year ORDER BY sum(n) DESC)::INT AS running_rank
    FROM (SELECT DISTINCT season, edition_year FROM won) y
    JOIN won ON won.season = y.season AND won.edition_year <= y.edition_year
    GROUP BY y.season, y.edition_year, country
)
SELECT *, lag(running_rank) OVER (PARTITION BY season, country ORDER BY edition_year) - running_rank AS places_gained
FROM running
