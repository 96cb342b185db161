-- Every landed index answer, unchanged.
SELECT commune, date, status, fetched_at, indices FROM index_responses
