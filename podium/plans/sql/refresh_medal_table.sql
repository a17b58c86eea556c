WITH latest AS (
    SELECT * FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY revised_at DESC, update_id DESC) = 1
), corrected AS (
    SELECT *, NULL::BIGINT AS update_id FROM edition_event_medals ANTI JOIN latest USING (result_id)
    UNION ALL
    SELECT edition_id, discipline_id, result_id, event_name, a.medal, a.participant, a.country, gender, update_id
    FROM (SELECT *, unnest(awards) AS a FROM latest)
)
SELECT coalesce(edition_year, 0) AS edition_year, e.season, discipline_id, discipline, gender, country,
       count(*) FILTER (medal = 'Gold') AS gold,
       count(*) FILTER (medal = 'Silver') AS silver,
       count(*) FILTER (medal = 'Bronze') AS bronze,
       count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS total,
       sum(CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END)::BIGINT AS weighted
FROM corrected LEFT JOIN editions e USING (edition_id) LEFT JOIN disciplines USING (discipline_id)
WHERE country IS NOT NULL
GROUP BY ALL
