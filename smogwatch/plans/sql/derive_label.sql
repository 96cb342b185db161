-- 0/1 label of every answer carrying an index, from the first letter of its quality word.
SELECT commune, date, fetched_at, indices.qualificatif AS word,
    CASE WHEN indices.qualificatif IS NULL THEN NULL WHEN starts_with(indices.qualificatif, 'M') THEN 0 ELSE 1 END AS qualificatif
FROM index_responses WHERE indices IS NOT NULL
