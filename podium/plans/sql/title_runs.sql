WITH awards AS (
    SELECT country, season, discipline_id, event_name, edition_year, medal,
           dense_rank() OVER (PARTITION BY season, discipline_id, event_name ORDER BY edition_year DESC) AS games_ago
    FROM edition_event_medals JOIN editions USING (edition_id)
    WHERE medal IN ('Gold', 'Silver', 'Bronze')
      AND country IS NOT NULL AND event_name IS NOT NULL AND edition_year IS NOT NULL
), titles AS (
    SELECT DISTINCT * FROM awards WHERE medal = 'Gold'
), marked AS (
    SELECT *, lag(games_ago) OVER in_order IS DISTINCT FROM games_ago + 1 AS starts_run
    FROM titles
    WINDOW in_order AS (PARTITION BY country, season, discipline_id, event_name ORDER BY edition_year)
), runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER in_order AS run_no
    FROM marked
    WINDOW in_order AS (PARTITION BY country, season, discipline_id, event_name ORDER BY edition_year)
)
SELECT country, season, discipline_id, event_name, count(*) AS streak_length, min(edition_year) AS first_year,
       max(edition_year) AS last_year, min(games_ago) = 1 AS ongoing
FROM runs
GROUP BY country, season, discipline_id, event_name, run_no
HAVING count(*) >= 2
