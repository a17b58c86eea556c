WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), shares AS (
    SELECT edition_year, season, discipline_id, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY edition_year, season, discipline_id) AS share
    FROM dated_awards
    GROUP BY edition_year, season, discipline_id, country
)
SELECT edition_year, season, discipline_id, sum(n)::BIGINT AS medals, count(*) AS winning_countries,
       sum(share * share) AS concentration, list_sum(max(share, 3)) AS top_three_share
FROM shares
GROUP BY ALL
