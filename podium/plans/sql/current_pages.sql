WITH fetches AS (
    SELECT *, coalesce(http_status = 200 AND html IS NOT NULL, false) AS good FROM site_pages
)
SELECT site, page_path, site || page_path AS url,
       first(fetch_id ORDER BY fetched_at DESC, fetch_id DESC) FILTER (good) AS fetch_id,
       max(fetched_at) FILTER (good) AS fetched_at,
       count(*) AS fetches,
       count(*) FILTER (NOT good) AS failed_fetches,
       count(DISTINCT html) FILTER (good) AS versions
FROM fetches
GROUP BY site, page_path
