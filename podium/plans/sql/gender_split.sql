WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), won AS (
    SELECT edition_year, season, country,
           count(*) FILTER (gender = 'Men') AS men_medals, count(*) FILTER (gender = 'Women') AS women_medals
    FROM dated_awards
    WHERE gender IN ('Men', 'Women')
    GROUP BY ALL
), available AS (
    SELECT edition_year, season, sum(men_medals) AS men, sum(women_medals) AS women FROM won GROUP BY ALL
)
SELECT won.*, men_medals / nullif(men, 0) AS men_share, women_medals / nullif(women, 0) AS women_share
FROM won JOIN available USING (edition_year, season)
