-- Feature means and null counts per stored label.
SELECT qualificatif, count(*) AS n,
    avg(CAST(rr6 AS DOUBLE)) AS mean_rr6, avg(CAST(td AS DOUBLE)) AS mean_td, avg(CAST(dd AS DOUBLE)) AS mean_dd, avg(CAST(ff AS DOUBLE)) AS mean_ff, avg(CAST(valeur AS DOUBLE)) AS mean_valeur, avg(CAST(vv AS DOUBLE)) AS mean_vv,
    count(*) FILTER (WHERE rr6 IS NULL) AS nulls_rr6, count(*) FILTER (WHERE td IS NULL) AS nulls_td, count(*) FILTER (WHERE dd IS NULL) AS nulls_dd, count(*) FILTER (WHERE ff IS NULL) AS nulls_ff, count(*) FILTER (WHERE valeur IS NULL) AS nulls_valeur, count(*) FILTER (WHERE vv IS NULL) AS nulls_vv
FROM pollution_archive GROUP BY qualificatif
