-- Rows and valid rows per stored label and index type.
SELECT qualificatif, type_valeur, count(*) AS n, count(*) FILTER (WHERE rr6 IS NOT NULL AND rr6 >= 0 AND td IS NOT NULL AND td >= 0 AND dd IS NOT NULL AND dd >= 0 AND ff IS NOT NULL AND ff >= 0 AND valeur IS NOT NULL AND valeur >= 0 AND vv IS NOT NULL AND vv >= 0) AS n_valid,
    count(*) / (SELECT count(*) FROM pollution_archive) AS share
FROM pollution_archive GROUP BY ALL
