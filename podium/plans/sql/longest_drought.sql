WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), contested AS (
    SELECT *, row_number() OVER (PARTITION BY season, discipline_id ORDER BY edition_year) AS step,
           count(*) OVER (PARTITION BY season, discipline_id) AS steps
    FROM (SELECT DISTINCT season, discipline_id, edition_year FROM dated_awards)
), every_year AS (
    SELECT country, season, discipline_id, edition_year, step, steps, coalesce(medals, 0) AS medals
    FROM contested
    JOIN (SELECT DISTINCT country, season, discipline_id FROM dated_awards) USING (season, discipline_id)
    LEFT JOIN (SELECT country, season, discipline_id, edition_year, count(*) AS medals FROM dated_awards GROUP BY ALL)
        USING (country, season, discipline_id, edition_year)
), runs AS (
    SELECT *, count(*) FILTER (medals > 0) OVER (contender ORDER BY step) AS wins,
           min(edition_year) FILTER (medals > 0) OVER (contender ORDER BY step DESC) AS ended_year
    FROM every_year
    WINDOW contender AS (PARTITION BY country, season, discipline_id)
)
SELECT country, season, discipline_id, count(*) AS drought_length, min(edition_year) AS first_year,
       max(edition_year) AS last_year, ended_year
FROM runs
WHERE medals = 0 AND wins > 0
GROUP BY country, season, discipline_id, ended_year
QUALIFY row_number() OVER (PARTITION BY country, season, discipline_id ORDER BY drought_length DESC, first_year) = 1
