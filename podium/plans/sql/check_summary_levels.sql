WITH parts AS (
    SELECT edition_id, country, sum(gold)::BIGINT AS gold_calc, sum(silver)::BIGINT AS silver_calc,
           sum(bronze)::BIGINT AS bronze_calc, sum(total)::BIGINT AS total_calc
    FROM (SELECT DISTINCT * FROM edition_discipline_medal_summary WHERE country IS NOT NULL)
    GROUP BY ALL
), wholes AS (
    SELECT edition_id, noc AS country, sum(gold)::BIGINT AS gold, sum(silver)::BIGINT AS silver,
           sum(bronze)::BIGINT AS bronze, sum(total)::BIGINT AS total
    FROM (SELECT DISTINCT * FROM edition_medal_summary WHERE noc IS NOT NULL)
    GROUP BY ALL
), paired AS (
    SELECT edition_id, country,
           coalesce(gold_calc, 0) AS gold_calc, coalesce(silver_calc, 0) AS silver_calc,
           coalesce(bronze_calc, 0) AS bronze_calc, coalesce(total_calc, 0) AS total_calc,
           coalesce(gold, 0) AS gold, coalesce(silver, 0) AS silver,
           coalesce(bronze, 0) AS bronze, coalesce(total, 0) AS total
    FROM parts FULL JOIN wholes USING (edition_id, country)
)
SELECT * FROM paired
WHERE gold_calc <> gold OR silver_calc <> silver OR bronze_calc <> bronze OR total_calc <> total
