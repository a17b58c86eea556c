WITH known AS (
    SELECT 'discipline_id' AS column_name, discipline_id AS repaired FROM disciplines
    UNION ALL SELECT 'country', country_id FROM countries
    UNION ALL SELECT 'medal', unnest(['Gold', 'Silver', 'Bronze'])
    UNION ALL SELECT 'gender', unnest(['Men', 'Women', 'Mixed', 'Open'])
), used AS (
    SELECT column_name, found, count(*) AS row_count
    FROM (UNPIVOT edition_event_medals ON discipline_id, medal, country, gender INTO NAME column_name VALUE found)
    GROUP BY ALL
)
SELECT u.column_name, found, min(repaired) AS repaired, row_count
FROM used u JOIN known k
    ON u.column_name = k.column_name
    AND lower(regexp_replace(found, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
        = lower(regexp_replace(k.repaired, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
GROUP BY u.column_name, found, row_count
HAVING count(*) = 1 AND min(k.repaired) <> found
