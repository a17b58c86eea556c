WITH medal_list AS (
    SELECT m.*, coalesce(edition_year, 0) AS edition_year, season,
           CASE medal WHEN 'Gold' THEN 7 WHEN 'Silver' THEN 4 WHEN 'Bronze' THEN 2 ELSE 0 END AS points
    FROM edition_event_medals m LEFT JOIN editions USING (edition_id)
    WHERE country IS NOT NULL
), scores AS (
    SELECT edition_year, season, country,
           count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (points > 0) AS total,
           sum(points)::BIGINT AS weighted
    FROM medal_list
    GROUP BY ALL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY edition_year, season ORDER BY gold DESC)::INT AS gold_rank,
           rank() OVER (PARTITION BY edition_year, season ORDER BY total DESC)::INT AS total_rank,
           rank() OVER (PARTITION BY edition_year, season ORDER BY weighted DESC)::INT AS weighted_rank
    FROM scores
), winners AS (
    SELECT edition_year, season, min(country) AS winner FROM ranked WHERE weighted_rank = 1 GROUP BY ALL
), available AS (
    SELECT edition_year, season, sum(gold) AS all_gold, sum(total) AS all_total, sum(weighted) AS all_weighted
    FROM scores
    GROUP BY ALL
), standings_winner AS (
    SELECT ranked.*, winner
    FROM ranked LEFT JOIN winners USING (edition_year, season)
    WHERE country = 'USA'
), share_of_edition AS (
    SELECT edition_year, season, country,
           gold / nullif(all_gold, 0) AS gold_perc, gold_rank,
           total / nullif(all_total, 0) AS total_perc, total_rank,
           weighted / nullif(all_weighted, 0) AS weighted_perc, weighted_rank
    FROM ranked LEFT JOIN available USING (edition_year, season)
    WHERE country = 'USA'
), best_disciplines AS (
    SELECT m.season, discipline_id, discipline,
           count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (points > 0) AS total,
           sum(points)::BIGINT AS weighted
    FROM medal_list m LEFT JOIN disciplines USING (discipline_id)
    WHERE country = 'USA'
    GROUP BY ALL
), share_of_discipline AS (
    SELECT m.season, discipline_id, discipline,
           count(*) FILTER (medal = 'Gold' AND country = 'USA')
               / nullif(count(*) FILTER (medal = 'Gold'), 0) AS gold_perc,
           count(*) FILTER (points > 0 AND country = 'USA') / nullif(count(*) FILTER (points > 0), 0) AS total_perc,
           sum(if(country = 'USA', points, 0)) / nullif(sum(points), 0) AS weighted_perc
    FROM medal_list m LEFT JOIN disciplines USING (discipline_id)
    WHERE m.season IS NOT NULL
    GROUP BY ALL
), report_lines AS (
    SELECT *, 'standings_winner' AS report,
           row_number() OVER (ORDER BY edition_year, season NULLS FIRST) AS line_no
    FROM standings_winner
    UNION ALL BY NAME
    SELECT *, 'share_of_edition' AS report,
           row_number() OVER (ORDER BY weighted_perc DESC NULLS LAST, edition_year, season NULLS FIRST) AS line_no
    FROM share_of_edition
    UNION ALL BY NAME
    SELECT *, 'best_disciplines' AS report,
           row_number() OVER (ORDER BY total DESC, season NULLS FIRST, discipline_id) AS line_no
    FROM best_disciplines
    UNION ALL BY NAME
    SELECT *, 'share_of_discipline' AS report,
           row_number() OVER (ORDER BY total_perc DESC NULLS LAST, season, discipline_id) AS line_no
    FROM share_of_discipline
)
SELECT report, line_no::INT AS line_no, edition_year, season, discipline_id, discipline, gold, total, weighted,
       gold_rank, total_rank, weighted_rank, gold_perc, total_perc, weighted_perc, winner
FROM report_lines
ORDER BY report, line_no
