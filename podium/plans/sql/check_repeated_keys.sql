WITH per_key (dataset, edition_id, copies, variants) AS (
    SELECT 'edition_disciplines', edition_id, count(*), count(DISTINCT t)
    FROM edition_disciplines t WHERE discipline_id IS NOT NULL
    GROUP BY edition_id, discipline_id
    UNION ALL
    SELECT 'edition_events', edition_id, count(*), count(DISTINCT t)
    FROM edition_events t WHERE result_id IS NOT NULL
    GROUP BY edition_id, result_id
    UNION ALL
    SELECT 'edition_event_medals', edition_id, count(*), count(DISTINCT t)
    FROM edition_event_medals t WHERE result_id IS NOT NULL AND medal IS NOT NULL AND participant IS NOT NULL
    GROUP BY edition_id, result_id, medal, participant
    UNION ALL
    SELECT 'edition_medal_summary', edition_id, count(*), count(DISTINCT t)
    FROM edition_medal_summary t WHERE noc IS NOT NULL
    GROUP BY edition_id, noc
    UNION ALL
    SELECT 'edition_discipline_medal_summary', edition_id, count(*), count(DISTINCT t)
    FROM edition_discipline_medal_summary t WHERE discipline_id IS NOT NULL AND country IS NOT NULL
    GROUP BY edition_id, discipline_id, country
)
SELECT dataset, edition_id, count(*) AS repeated_keys, sum(copies - 1)::BIGINT AS surplus_rows,
       count(*) FILTER (variants > 1) AS conflicting_keys
FROM per_key
WHERE copies > 1
GROUP BY ALL
