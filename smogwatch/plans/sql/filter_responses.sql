-- Successful answers that carry an index.
SELECT commune, date, status, fetched_at, indices FROM index_responses WHERE status = 200 AND indices IS NOT NULL
