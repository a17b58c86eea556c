SELECT m.*,
       CASE WHEN country IS NULL THEN 'no_country'
            WHEN medal NOT IN ('Gold', 'Silver', 'Bronze') THEN 'other_medal'
            WHEN e.edition_id IS NULL THEN 'unknown_edition'
            WHEN edition_year IS NULL THEN 'no_year'
            WHEN d.discipline_id IS NULL THEN 'unknown_discipline' END AS reason
FROM edition_event_medals m
LEFT JOIN editions e ON e.edition_id = m.edition_id
LEFT JOIN disciplines d ON d.discipline_id = m.discipline_id
WHERE reason IS NOT NULL
