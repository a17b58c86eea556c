WITH counted (dataset, row_count, filled, different) AS (
    SELECT 'disciplines', n, [*COLUMNS('^f_')], [*COLUMNS('^d_')]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) AS 'f_\0', count(DISTINCT COLUMNS(*)) AS 'd_\0'
          FROM disciplines)
    UNION ALL
    SELECT 'countries', n, [*COLUMNS('^f_')], [*COLUMNS('^d_')]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) AS 'f_\0', count(DISTINCT COLUMNS(*)) AS 'd_\0'
          FROM countries)
    UNION ALL
    SELECT 'editions', n, [*COLUMNS('^f_')], [*COLUMNS('^d_')]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) AS 'f_\0', count(DISTINCT COLUMNS(*)) AS 'd_\0'
          FROM editions)
    UNION ALL
    SELECT 'edition_disciplines', n, [*COLUMNS('^f_')], [*COLUMNS('^d_')]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) AS 'f_\0', count(DISTINCT COLUMNS(*)) AS 'd_\0'
          FROM edition_disciplines)
    UNION ALL
    SELECT 'edition_events', n, [*COLUMNS('^f_')], [*COLUMNS('^d_')]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) AS 'f_\0', count(DISTINCT COLUMNS(*)) AS 'd_\0'
          FROM edition_events)
    UNION ALL
    SELECT 'edition_event_medals', n, [*COLUMNS('^f_')], [*COLUMNS('^d_')]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) AS 'f_\0', count(DISTINCT COLUMNS(*)) AS 'd_\0'
          FROM edition_event_medals)
    UNION ALL
    SELECT 'edition_medal_summary', n, [*COLUMNS('^f_')], [*COLUMNS('^d_')]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) AS 'f_\0', count(DISTINCT COLUMNS(*)) AS 'd_\0'
          FROM edition_medal_summary)
    UNION ALL
    SELECT 'edition_discipline_medal_summary', n, [*COLUMNS('^f_')], [*COLUMNS('^d_')]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) AS 'f_\0', count(DISTINCT COLUMNS(*)) AS 'd_\0'
          FROM edition_discipline_medal_summary)
)
SELECT dataset, column_name, ordinal_position::INT AS column_no, row_count,
       row_count - filled[ordinal_position] AS null_count, different[ordinal_position] AS distinct_count
FROM counted JOIN information_schema.columns ON table_name = dataset
