WITH awards AS (
    SELECT *, CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
), won AS (
    SELECT coalesce(country, country_id) AS country, country_name,
           count(*) FILTER (medal = 'Gold') AS gold,
           count(*) FILTER (medal = 'Silver') AS silver,
           count(*) FILTER (medal = 'Bronze') AS bronze,
           count(medal) AS total, count(DISTINCT edition_id) AS editions_with_medal,
           min(edition_year) AS first_year, max(edition_year) AS last_year
    FROM awards LEFT JOIN editions USING (edition_id) FULL JOIN countries ON country_id = country
    GROUP BY 1, 2
)
SELECT *, rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC)::INT AS place FROM won
