-- Request outcomes per commune and month.
WITH d AS (
    SELECT commune, date, count(*) AS n,
        bool_or(status = 200 AND indices IS NOT NULL) AS usable,
        bool_or(status = 200) AS any_200,
        count(DISTINCT fetched_at) AS fetches
    FROM index_responses GROUP BY commune, date
)
SELECT commune, CAST(date_trunc('month', date) AS DATE) AS month, sum(n) AS n_rows, count(*) AS n_days,
    count(*) FILTER (WHERE usable) AS usable_days,
    count(*) FILTER (WHERE any_200 AND NOT usable) AS no_index_days,
    count(*) FILTER (WHERE NOT any_200) AS failed_days,
    count(*) FILTER (WHERE fetches > 1) AS retried_days
FROM d GROUP BY ALL
