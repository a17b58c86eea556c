WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), shares AS (
    SELECT season, discipline_id, event_name, count(*) FILTER (country = 'USA') AS medals, count(*) AS available,
           medals / available AS share
    FROM dated_awards
    WHERE event_name IS NOT NULL
    GROUP BY season, discipline_id, event_name
)
SELECT *, rank() OVER (ORDER BY share DESC)::INT AS share_rank FROM shares WHERE medals > 0
