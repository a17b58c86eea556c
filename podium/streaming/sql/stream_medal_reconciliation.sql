WITH counted AS (
    SELECT edition_id, country, count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS detail
    FROM edition_event_medals
    WHERE country IS NOT NULL
    GROUP BY ALL
), claimed AS (
    SELECT edition_id, noc AS country, max(total) AS published
    FROM edition_medal_summary
    WHERE noc IS NOT NULL
    GROUP BY ALL
)
SELECT edition_id, sum(coalesce(detail, 0))::BIGINT AS detail_total,
       sum(coalesce(published, 0))::BIGINT AS published_total,
       count(*) FILTER (coalesce(detail, 0) <> coalesce(published, 0)) AS differing_countries,
       differing_countries = 0 AS agrees
FROM counted FULL JOIN claimed USING (edition_id, country)
GROUP BY edition_id
