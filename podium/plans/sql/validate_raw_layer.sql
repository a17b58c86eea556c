WITH discipline_counts AS (
    SELECT edition_id, count(*) AS calculated, discipline_count AS published
    FROM edition_disciplines JOIN editions USING (edition_id)
    GROUP BY edition_id, discipline_count
    HAVING count(*) <> discipline_count
), event_counts AS (
    SELECT edition_id, count(*) AS calculated, medal_event_count AS published
    FROM edition_events JOIN editions USING (edition_id)
    GROUP BY edition_id, medal_event_count
    HAVING count(*) <> medal_event_count
), counted AS (
    SELECT edition_id, country,
           count(*) FILTER (medal = 'Gold') AS gold_calc,
           count(*) FILTER (medal = 'Silver') AS silver_calc,
           count(*) FILTER (medal = 'Bronze') AS bronze_calc,
           count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS total_calc
    FROM edition_event_medals
    GROUP BY ALL
), paired AS (
    SELECT coalesce(c.edition_id, s.edition_id) AS edition_id, coalesce(country, noc) AS country,
           coalesce(gold_calc, 0) AS gold_calc, coalesce(silver_calc, 0) AS silver_calc,
           coalesce(bronze_calc, 0) AS bronze_calc, coalesce(total_calc, 0) AS total_calc,
           coalesce(gold, 0) AS gold, coalesce(silver, 0) AS silver,
           coalesce(bronze, 0) AS bronze, coalesce(total, 0) AS total
    FROM counted c FULL JOIN edition_medal_summary s ON c.edition_id = s.edition_id AND country = noc
)
SELECT 'disciplines' AS check_name, edition_id, NULL::VARCHAR AS country, 'count' AS measure, calculated, published
FROM discipline_counts
UNION ALL SELECT 'events', edition_id, NULL, 'count', calculated, published FROM event_counts
UNION ALL SELECT 'medals', edition_id, country, 'gold', gold_calc, gold FROM paired WHERE gold_calc <> gold
UNION ALL SELECT 'medals', edition_id, country, 'silver', silver_calc, silver FROM paired WHERE silver_calc <> silver
UNION ALL SELECT 'medals', edition_id, country, 'bronze', bronze_calc, bronze FROM paired WHERE bronze_calc <> bronze
UNION ALL SELECT 'medals', edition_id, country, 'total', total_calc, total FROM paired WHERE total_calc <> total
