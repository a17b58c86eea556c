WITH ways_to_count AS (
    SELECT 'all_rows' AS way, edition_id, country, medal FROM edition_event_medals
    UNION ALL
    SELECT 'without_repeats', edition_id, country, medal FROM (SELECT DISTINCT * FROM edition_event_medals)
    UNION ALL
    SELECT 'once_per_event', edition_id, country, medal
    FROM (SELECT DISTINCT * EXCLUDE (participant) FROM edition_event_medals)
), counted AS (
    SELECT edition_id, country,
           any_value(medals) FILTER (way = 'all_rows') AS all_rows,
           any_value(medals) FILTER (way = 'without_repeats') AS without_repeats,
           any_value(medals) FILTER (way = 'once_per_event') AS once_per_event
    FROM (
        SELECT way, edition_id, country,
               [count(*) FILTER (medal = 'Gold'), count(*) FILTER (medal = 'Silver'),
                count(*) FILTER (medal = 'Bronze')] AS medals
        FROM ways_to_count
        GROUP BY way, edition_id, country
    )
    GROUP BY edition_id, country
), paired AS (
    SELECT coalesce(c.edition_id, s.edition_id) AS edition_id, coalesce(country, noc) AS country,
           coalesce(all_rows, [0, 0, 0]) AS all_rows, without_repeats, once_per_event, noc IS NOT NULL AS has_row,
           [coalesce(gold, 0), coalesce(silver, 0), coalesce(bronze, 0)] AS claimed, coalesce(total, 0) AS total
    FROM counted c FULL JOIN edition_medal_summary s ON c.edition_id = s.edition_id AND country = noc
)
SELECT edition_id, country,
       CASE WHEN country IS NULL THEN 'no_country'
            WHEN claimed = all_rows THEN 'wrong_total'
            WHEN NOT has_row THEN 'not_published'
            WHEN claimed = [0, 0, 0] THEN 'published_as_none'
            WHEN all_rows = [0, 0, 0] THEN 'no_medal_rows'
            WHEN claimed = without_repeats THEN 'repeated_rows'
            WHEN claimed = once_per_event THEN 'shared_medals'
            ELSE 'unexplained' END AS cause,
       list_sum(all_rows)::BIGINT AS calculated, total AS published
FROM paired
WHERE claimed <> all_rows OR total <> list_sum(all_rows)
