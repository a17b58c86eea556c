WITH latest AS (
    SELECT * FROM result_updates
    WHERE epoch_us(revised_at) <= epoch_us(TIMESTAMP '2026-03-17 12:00:00')
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY revised_at DESC, update_id DESC) = 1
), corrected AS (
    SELECT edition_id, medal, country FROM edition_event_medals ANTI JOIN latest USING (result_id)
    UNION ALL
    SELECT edition_id, a.medal, a.country FROM (SELECT edition_id, unnest(awards) AS a FROM latest)
), scores AS (
    SELECT coalesce(edition_year, 0) AS edition_year, season, country,
           count(*) FILTER (medal = 'Gold') AS gold,
           count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS total,
           sum(CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END)::BIGINT AS weighted
    FROM corrected LEFT JOIN editions USING (edition_id)
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       rank() OVER (PARTITION BY edition_year, season ORDER BY gold DESC)::INT AS gold_rank,
       rank() OVER (PARTITION BY edition_year, season ORDER BY total DESC)::INT AS total_rank,
       rank() OVER (PARTITION BY edition_year, season ORDER BY weighted DESC)::INT AS weighted_rank
FROM scores
