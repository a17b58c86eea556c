WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), athletes AS (
    SELECT a.*, coalesce(country_group_id, country) AS nation,
           sum(points) OVER (PARTITION BY participant, nation, edition_year) AS year_score
    FROM dated_awards a LEFT JOIN countries ON country_id = country
    WHERE participant IS NOT NULL AND NOT coalesce(starts_with(participant, country_name), false)
)
SELECT participant, nation AS country_group_id, min(edition_year) AS first_year, max(edition_year) AS last_year,
       count(DISTINCT edition_id) AS edition_count, count(DISTINCT discipline_id) AS discipline_count,
       count(*) FILTER (medal = 'Gold') AS gold, count(*) AS total,
       first(edition_year ORDER BY year_score DESC, edition_year) AS peak_year
FROM athletes
GROUP BY participant, nation
