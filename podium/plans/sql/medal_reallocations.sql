WITH latest AS (
    SELECT * FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY revised_at DESC, update_id DESC) = 1
), corrected AS (
    SELECT *, NULL::BIGINT AS update_id FROM edition_event_medals ANTI JOIN latest USING (result_id)
    UNION ALL
    SELECT edition_id, discipline_id, result_id, event_name, a.medal, a.participant, a.country, gender, update_id
    FROM (SELECT *, unnest(awards) AS a FROM latest)
), sides AS (
    SELECT side, edition_id, country,
           count(*) FILTER (medal = 'Gold') AS gold,
           count(*) FILTER (medal = 'Silver') AS silver,
           count(*) FILTER (medal = 'Bronze') AS bronze,
           rank() OVER (PARTITION BY side, edition_id ORDER BY 7 * gold + 4 * silver + 2 * bronze DESC)::INT AS place
    FROM (SELECT *, -1 AS side FROM edition_event_medals UNION ALL BY NAME SELECT *, 1 AS side FROM corrected)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
    GROUP BY side, edition_id, country
)
SELECT edition_id, country, sum(side * gold)::BIGINT AS gold_change, sum(side * silver)::BIGINT AS silver_change,
       sum(side * bronze)::BIGINT AS bronze_change,
       min(place) FILTER (side = -1) AS rank_before, min(place) FILTER (side = 1) AS rank_after
FROM sides
GROUP BY edition_id, country
HAVING gold_change <> 0 OR silver_change <> 0 OR bronze_change <> 0
