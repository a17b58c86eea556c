WITH profiles AS (
    SELECT country, discipline_id, event_name,
           count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY country)) AS unit
    FROM edition_event_medals
    WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') AND event_name IS NOT NULL
    GROUP BY country, discipline_id, event_name
), cosines AS (
    SELECT a.country, b.country AS neighbour, sum(a.unit * b.unit) AS similarity
    FROM profiles a JOIN profiles b USING (discipline_id, event_name)
    WHERE a.country <> b.country
    GROUP BY ALL
)
SELECT country, neighbour,
       row_number() OVER (PARTITION BY country ORDER BY round(similarity, 9) DESC, neighbour)::INT AS neighbour_no,
       similarity
FROM cosines
QUALIFY neighbour_no <= 5
