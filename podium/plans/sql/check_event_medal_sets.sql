WITH listed AS (
    SELECT edition_id, discipline_id, result_id, count(*) AS listings FROM edition_events GROUP BY ALL
), won AS (
    SELECT edition_id, discipline_id, result_id,
           count(*) FILTER (medal = 'Gold' AND country IS NOT NULL) AS gold,
           count(*) FILTER (medal = 'Silver' AND country IS NOT NULL) AS silver,
           count(*) FILTER (medal = 'Bronze' AND country IS NOT NULL) AS bronze
    FROM edition_event_medals
    GROUP BY ALL
), sets AS (
    SELECT edition_id, discipline_id, result_id, coalesce(listings, 0) AS listings,
           coalesce(gold, 0) AS gold, coalesce(silver, 0) AS silver, coalesce(bronze, 0) AS bronze
    FROM listed FULL JOIN won USING (edition_id, discipline_id, result_id)
    WHERE result_id IS NOT NULL
)
SELECT edition_id, discipline_id, result_id,
       CASE WHEN listings = 0 THEN 'not_listed'
            WHEN gold + silver + bronze = 0 THEN 'no_medals'
            ELSE 'unusual_set' END AS finding,
       listings, gold, silver, bronze
FROM sets
WHERE listings = 0 OR [gold, silver, bronze] NOT IN ([1, 1, 1], [1, 1, 2], [2, 0, 1], [1, 2, 0])
