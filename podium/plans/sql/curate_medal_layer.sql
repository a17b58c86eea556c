WITH latest AS (
    SELECT * FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY revised_at DESC, update_id DESC) = 1
), merged AS (
    SELECT edition_id, discipline_id, medal, country, gender
    FROM edition_event_medals ANTI JOIN latest USING (result_id)
    UNION ALL
    SELECT edition_id, discipline_id, a.medal, a.country, gender FROM (SELECT *, unnest(awards) AS a FROM latest)
), spellings AS (
    SELECT *, translate(regexp_replace(spelling, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM (
        SELECT 'discipline_id' AS field, discipline_id AS spelling, true AS is_known FROM disciplines
        UNION SELECT 'country', country_id, true FROM countries
        UNION SELECT 'medal', unnest(['Gold', 'Silver', 'Bronze']), true
        UNION SELECT 'gender', unnest(['Men', 'Women', 'Mixed', 'Open']), true
        UNION SELECT field, spelling, false
        FROM (UNPIVOT merged ON discipline_id, medal, country, gender INTO NAME field VALUE spelling)
    )
), meanings AS (
    SELECT field, spelling, min(spelling) FILTER (is_known) OVER alike AS meaning
    FROM spellings
    WINDOW alike AS (PARTITION BY field, plain)
    QUALIFY NOT is_known AND count(*) FILTER (is_known) OVER alike = 1
), mended AS (
    SELECT edition_id, coalesce(d.meaning, discipline_id) AS discipline_id, coalesce(m.meaning, medal) AS medal,
           coalesce(c.meaning, country) AS country, coalesce(g.meaning, gender) AS gender
    FROM merged
    LEFT JOIN meanings d ON d.field = 'discipline_id' AND d.spelling = discipline_id
    LEFT JOIN meanings m ON m.field = 'medal' AND m.spelling = medal
    LEFT JOIN meanings c ON c.field = 'country' AND c.spelling = country
    LEFT JOIN meanings g ON g.field = 'gender' AND g.spelling = gender
)
SELECT edition_year, e.season, discipline_id, discipline, gender, country,
       count(*) FILTER (medal = 'Gold') AS gold,
       count(*) FILTER (medal = 'Silver') AS silver,
       count(*) FILTER (medal = 'Bronze') AS bronze,
       count(*) AS total,
       sum(CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 ELSE 2 END)::BIGINT AS weighted
FROM mended JOIN editions e USING (edition_id) JOIN disciplines USING (discipline_id)
WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
GROUP BY ALL
