-- The day before every requested date.
SELECT DISTINCT date AS as_of, CAST(date - INTERVAL 1 DAY AS DATE) AS previous FROM index_responses
