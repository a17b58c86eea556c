SELECT to_timestamp(floor(epoch(revised_at) / 86400) * 86400) AS day_start, discipline_id, count(*) AS updates,
       count(*) FILTER (len(awards) = 0) AS annulments,
       count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400000000) AS late_updates,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM result_updates)
GROUP BY ALL
