WITH fetches AS (
    SELECT site, floor(epoch_us(fetched_at) / 86400e6) AS day_no, http_status,
           coalesce(http_status = 200 AND html IS NOT NULL, false) AS is_good
    FROM site_pages
), days AS (
    SELECT site, day_no, count(*) AS fetches, count(*) FILTER (is_good) AS good,
           count(*) FILTER (http_status IS NULL) AS unanswered, count(*) FILTER (http_status = 429) AS throttled,
           count(*) FILTER (http_status >= 500) AS server_errors
    FROM fetches
    GROUP BY ALL
)
SELECT site, to_timestamp(day_no * 86400) AS day_start, fetches, good, unanswered, throttled, server_errors,
       (SELECT avg(is_good::INT) FROM fetches f
        WHERE f.site = d.site AND f.day_no BETWEEN d.day_no - 6 AND d.day_no) AS week_success_rate
FROM days d
