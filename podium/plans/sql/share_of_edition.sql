WITH medal_list AS (
    SELECT m.*, coalesce(edition_year, 0) AS edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m LEFT JOIN editions USING (edition_id)
    WHERE country IS NOT NULL
), scores AS (
    SELECT edition_year, season, country,
           count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (points > 0) AS total,
           sum(points)::BIGINT AS weighted
    FROM medal_list
    GROUP BY ALL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY edition_year, season ORDER BY gold DESC)::INT AS gold_rank,
           rank() OVER (PARTITION BY edition_year, season ORDER BY total DESC)::INT AS total_rank,
           rank() OVER (PARTITION BY edition_year, season ORDER BY weighted DESC)::INT AS weighted_rank
    FROM scores
), available AS (
    SELECT edition_year, season, sum(gold) AS all_gold, sum(total) AS all_total, sum(weighted) AS all_weighted
    FROM scores
    GROUP BY ALL
)
SELECT edition_year, season, country,
       gold / nullif(all_gold, 0) AS gold_perc, gold_rank,
       total / nullif(all_total, 0) AS total_perc, total_rank,
       weighted / nullif(all_weighted, 0) AS weighted_perc, weighted_rank
FROM ranked LEFT JOIN available USING (edition_year, season)
WHERE country = 'USA'
ORDER BY weighted_perc DESC NULLS LAST, edition_year, season NULLS FIRST
