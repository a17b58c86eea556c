WITH latest AS (
    SELECT * FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY revised_at DESC, update_id DESC) = 1
), corrected AS (
    SELECT *, NULL::BIGINT AS update_id FROM edition_event_medals ANTI JOIN latest USING (result_id)
    UNION ALL
    SELECT edition_id, discipline_id, result_id, event_name, a.medal, a.participant, a.country, gender, update_id
    FROM (SELECT *, unnest(awards) AS a FROM latest)
)
SELECT * EXCLUDE (update_id) FROM corrected
