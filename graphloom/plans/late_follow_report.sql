-- Lines, missing and late event times, and the largest delay per landing day.
SELECT CAST(landed_at AS DATE) AS day, count(*) AS n_lines,
       count(*) FILTER (WHERE event_at IS NULL) AS n_no_event,
       count(*) FILTER (WHERE date_diff('microsecond', event_at, landed_at) > 86400000000) AS n_late,
       CAST(max(floor(date_diff('microsecond', event_at, landed_at) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM follow_lines GROUP BY CAST(landed_at AS DATE)
