WITH scores AS (
    SELECT site, edition_year, season, country,
           sum(gold)::BIGINT AS gold, sum(total)::BIGINT AS total, sum(weighted)::BIGINT AS weighted
    FROM site_medal_table
    GROUP BY ALL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY site, edition_year, season ORDER BY gold DESC)::INT AS gold_rank,
           rank() OVER (PARTITION BY site, edition_year, season ORDER BY total DESC)::INT AS total_rank,
           rank() OVER (PARTITION BY site, edition_year, season ORDER BY weighted DESC)::INT AS weighted_rank
    FROM scores
), games AS (
    SELECT site, edition_year, season, min(country) FILTER (weighted_rank = 1) AS winner,
           sum(gold) AS all_gold, sum(total) AS all_total, sum(weighted) AS all_weighted
    FROM ranked
    GROUP BY ALL
), own AS (
    SELECT * FROM ranked LEFT JOIN games USING (site, edition_year, season) WHERE country = 'USA'
), report_lines AS (
    SELECT 'standings_winner' AS report, site, edition_year, season, gold, total, weighted,
           gold_rank, total_rank, weighted_rank, winner
    FROM own
    UNION ALL BY NAME
    SELECT 'share_of_edition' AS report, site, edition_year, season, gold_rank, total_rank, weighted_rank,
           gold / nullif(all_gold, 0) AS gold_perc, total / nullif(all_total, 0) AS total_perc,
           weighted / nullif(all_weighted, 0) AS weighted_perc
    FROM own
    UNION ALL BY NAME
    SELECT 'best_disciplines' AS report, site, season, discipline_id, discipline,
           sum(gold)::BIGINT AS gold, sum(total)::BIGINT AS total, sum(weighted)::BIGINT AS weighted
    FROM site_medal_table
    WHERE country = 'USA'
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'share_of_discipline' AS report, site, season, discipline_id, discipline,
           sum(if(country = 'USA', gold, 0)) / nullif(sum(gold), 0) AS gold_perc,
           sum(if(country = 'USA', total, 0)) / nullif(sum(total), 0) AS total_perc,
           sum(if(country = 'USA', weighted, 0)) / nullif(sum(weighted), 0) AS weighted_perc
    FROM site_medal_table
    WHERE season IS NOT NULL
    GROUP BY ALL
)
SELECT site, report,
       row_number() OVER (
           PARTITION BY site, report
           ORDER BY CASE report WHEN 'share_of_edition' THEN weighted_perc WHEN 'best_disciplines' THEN total
                                WHEN 'share_of_discipline' THEN total_perc END DESC NULLS LAST,
                    edition_year, season NULLS FIRST, discipline_id, discipline NULLS FIRST
       )::INT AS line_no,
       edition_year, season, discipline_id, discipline, gold, total, weighted,
       gold_rank, total_rank, weighted_rank, gold_perc, total_perc, weighted_perc, winner
FROM report_lines
ORDER BY site, report, line_no
