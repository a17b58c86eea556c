WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), won AS (
    SELECT season, discipline_id, country,
           count(*) FILTER (gender = 'Men') AS men_medals, count(*) FILTER (gender = 'Women') AS women_medals
    FROM dated_awards
    WHERE gender IN ('Men', 'Women')
    GROUP BY ALL
), available AS (
    SELECT season, discipline_id, sum(men_medals) AS men, sum(women_medals) AS women FROM won GROUP BY ALL
)
SELECT country, season, discipline_id, men_medals / men AS men_share, women_medals / women AS women_share,
       women_share - men_share AS gap,
       CASE sign(women_medals * men - men_medals * women)
            WHEN 1 THEN 'women' WHEN -1 THEN 'men' ELSE 'level' END AS stronger
FROM won JOIN available USING (season, discipline_id)
WHERE men > 0 AND women > 0
