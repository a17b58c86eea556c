WITH dated_awards AS (
    SELECT m.*, edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m JOIN editions USING (edition_id)
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND edition_year IS NOT NULL
), won AS (
    SELECT season, discipline_id, country, count(*) AS n FROM dated_awards GROUP BY ALL
), shares AS (
    SELECT season, discipline_id, sum(if(country = 'USA', n, 0))::BIGINT AS medals, sum(n)::BIGINT AS available,
           medals / available AS share, first(country ORDER BY n DESC, country) AS leader
    FROM won
    GROUP BY season, discipline_id
)
SELECT *, rank() OVER (ORDER BY share, available DESC)::INT AS worst_rank FROM shares
