WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM result_updates)
    QUALIFY list_sort(awards)
        IS DISTINCT FROM lag(list_sort(awards)) OVER (PARTITION BY result_id ORDER BY revised_at, update_id)
)
SELECT result_id, (row_number() OVER versions)::INT AS version_no, update_id, revised_at AS valid_from,
       lead(revised_at) OVER versions AS valid_to, len(awards)::INT AS award_count
FROM starts
WINDOW versions AS (PARTITION BY result_id ORDER BY revised_at, update_id)
