-- Attempts, last status and usability per commune-day.
SELECT commune, date, count(*) AS attempts,
    CAST(arg_min(status, struct_pack(f := -epoch_us(fetched_at), s := status)) AS INTEGER) AS last_status,
    min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
    bool_or(status = 200 AND indices IS NOT NULL) AS usable,
    CAST(date_diff('day', date, CAST(min(fetched_at) FILTER (WHERE status = 200 AND indices IS NOT NULL) AS DATE)) AS INTEGER) AS lag_days
FROM index_responses GROUP BY commune, date
