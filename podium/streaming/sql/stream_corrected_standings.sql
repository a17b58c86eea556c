WITH latest AS (
    SELECT * FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY revised_at DESC, update_id DESC) = 1
), corrected AS (
    SELECT *, NULL::BIGINT AS update_id FROM edition_event_medals ANTI JOIN latest USING (result_id)
    UNION ALL
    SELECT edition_id, discipline_id, result_id, event_name, a.medal, a.participant, a.country, gender, update_id
    FROM (SELECT *, unnest(awards) AS a FROM latest)
)
SELECT edition_year, season, country, count(*) FILTER (medal = 'Gold') AS gold, count(*) AS total,
       sum(CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 ELSE 2 END)::BIGINT AS weighted,
       rank() OVER (PARTITION BY edition_year, season ORDER BY weighted DESC)::INT AS weighted_rank
FROM corrected JOIN editions USING (edition_id)
WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
GROUP BY edition_year, season, country
