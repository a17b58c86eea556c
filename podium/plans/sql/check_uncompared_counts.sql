WITH sides AS (
    SELECT 'disciplines' AS check_name, edition_id, season, calculated, discipline_count AS published
    FROM (SELECT edition_id, count(*) AS calculated FROM edition_disciplines GROUP BY ALL)
    FULL JOIN editions USING (edition_id)
    UNION ALL
    SELECT 'events' AS check_name, edition_id, season, calculated, medal_event_count AS published
    FROM (SELECT edition_id, count(*) AS calculated FROM edition_events GROUP BY ALL)
    FULL JOIN editions USING (edition_id)
)
SELECT check_name, edition_id,
       CASE WHEN season IS NULL THEN 'no_edition'
            WHEN published IS NULL THEN 'no_published_count'
            ELSE 'no_detail_rows' END AS reason,
       coalesce(calculated, 0) AS calculated, published
FROM sides
WHERE calculated IS NULL OR published IS NULL
