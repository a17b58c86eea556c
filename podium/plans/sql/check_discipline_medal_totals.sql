WITH counted AS (
    SELECT edition_id, discipline_id, country,
           count(*) FILTER (medal = 'Gold') AS gold_calc,
           count(*) FILTER (medal = 'Silver') AS silver_calc,
           count(*) FILTER (medal = 'Bronze') AS bronze_calc,
           count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS total_calc
    FROM edition_event_medals
    GROUP BY ALL
), paired AS (
    SELECT edition_id, discipline_id, country,
           coalesce(gold_calc, 0) AS gold_calc, coalesce(silver_calc, 0) AS silver_calc,
           coalesce(bronze_calc, 0) AS bronze_calc, coalesce(total_calc, 0) AS total_calc,
           coalesce(gold, 0) AS gold, coalesce(silver, 0) AS silver,
           coalesce(bronze, 0) AS bronze, coalesce(total, 0) AS total
    FROM counted FULL JOIN edition_discipline_medal_summary USING (edition_id, discipline_id, country)
    WHERE country IS NOT NULL
)
SELECT * FROM paired
WHERE gold_calc <> gold OR silver_calc <> silver OR bronze_calc <> bronze OR total_calc <> total
