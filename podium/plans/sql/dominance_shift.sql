WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), contested AS (
    SELECT *, row_number() OVER (PARTITION BY season, discipline_id ORDER BY edition_year) AS step,
           count(*) OVER (PARTITION BY season, discipline_id) AS steps
    FROM (SELECT DISTINCT season, discipline_id, edition_year FROM dated_awards)
), halves AS (
    SELECT season, discipline_id, min(edition_year) FILTER (step > steps // 2) AS split_year,
           count(*) FILTER (step <= steps // 2 AND country = 'USA')
               / count(*) FILTER (step <= steps // 2) AS early_share,
           count(*) FILTER (step > steps // 2 AND country = 'USA') / count(*) FILTER (step > steps // 2) AS late_share
    FROM dated_awards JOIN contested USING (season, discipline_id, edition_year)
    WHERE steps >= 2
    GROUP BY ALL
)
SELECT *, late_share - early_share AS shift,
       CASE sign(shift) WHEN 1 THEN 'rose' WHEN -1 THEN 'fell' ELSE 'level' END AS trend
FROM halves
