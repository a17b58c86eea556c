WITH held AS (
    SELECT DISTINCT season, edition_year, discipline_id, true AS is_held
    FROM edition_disciplines JOIN editions USING (edition_id)
    WHERE edition_year IS NOT NULL
), every_year AS (
    SELECT season, edition_year, discipline_id, is_held, lag(is_held) OVER years AS was_held,
           max(edition_year) FILTER (is_held)
               OVER (years ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_held_year
    FROM (SELECT DISTINCT season, edition_year FROM held)
    JOIN (SELECT DISTINCT season, discipline_id FROM held) USING (season)
    LEFT JOIN held USING (season, edition_year, discipline_id)
    WINDOW years AS (PARTITION BY season, discipline_id ORDER BY edition_year)
)
SELECT season, edition_year, discipline_id,
       CASE WHEN was_held THEN 'dropped' WHEN last_held_year IS NULL THEN 'new' ELSE 'returned' END AS change_kind,
       last_held_year
FROM every_year
WHERE is_held IS DISTINCT FROM was_held
