WITH unmatched (dataset, column_name, missing_value) AS (
    SELECT 'editions', 'host_country', host_country::VARCHAR FROM editions
    WHERE host_country NOT IN (SELECT country_id FROM countries)
    UNION ALL
    SELECT 'edition_disciplines', 'edition_id', edition_id::VARCHAR FROM edition_disciplines
    WHERE edition_id NOT IN (SELECT edition_id FROM editions)
    UNION ALL
    SELECT 'edition_disciplines', 'discipline_id', discipline_id::VARCHAR FROM edition_disciplines
    WHERE discipline_id NOT IN (SELECT discipline_id FROM disciplines)
    UNION ALL
    SELECT 'edition_events', 'edition_id', edition_id::VARCHAR FROM edition_events
    WHERE edition_id NOT IN (SELECT edition_id FROM editions)
    UNION ALL
    SELECT 'edition_events', 'discipline_id', discipline_id::VARCHAR FROM edition_events
    WHERE discipline_id NOT IN (SELECT discipline_id FROM disciplines)
    UNION ALL
    SELECT 'edition_event_medals', 'edition_id', edition_id::VARCHAR FROM edition_event_medals
    WHERE edition_id NOT IN (SELECT edition_id FROM editions)
    UNION ALL
    SELECT 'edition_event_medals', 'discipline_id', discipline_id::VARCHAR FROM edition_event_medals
    WHERE discipline_id NOT IN (SELECT discipline_id FROM disciplines)
    UNION ALL
    SELECT 'edition_event_medals', 'country', country::VARCHAR FROM edition_event_medals
    WHERE country NOT IN (SELECT country_id FROM countries)
    UNION ALL
    SELECT 'edition_medal_summary', 'edition_id', edition_id::VARCHAR FROM edition_medal_summary
    WHERE edition_id NOT IN (SELECT edition_id FROM editions)
    UNION ALL
    SELECT 'edition_medal_summary', 'noc', noc::VARCHAR FROM edition_medal_summary
    WHERE noc NOT IN (SELECT country_id FROM countries)
    UNION ALL
    SELECT 'edition_discipline_medal_summary', 'edition_id', edition_id::VARCHAR FROM edition_discipline_medal_summary
    WHERE edition_id NOT IN (SELECT edition_id FROM editions)
    UNION ALL
    SELECT 'edition_discipline_medal_summary', 'discipline_id', discipline_id FROM edition_discipline_medal_summary
    WHERE discipline_id NOT IN (SELECT discipline_id FROM disciplines)
    UNION ALL
    SELECT 'edition_discipline_medal_summary', 'country', country::VARCHAR FROM edition_discipline_medal_summary
    WHERE country NOT IN (SELECT country_id FROM countries)
)
SELECT *, count(*) AS row_count FROM unmatched WHERE missing_value IS NOT NULL GROUP BY ALL
