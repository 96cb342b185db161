-- Each month of the archive, classified by Naive Bayes fitted to all examples before it.
WITH ex AS (
    SELECT date_trunc('month', date_indice)::DATE AS month, CAST(qualificatif AS INTEGER) AS label, CAST(rr6 AS DOUBLE) AS rr6, CAST(td AS DOUBLE) AS td, CAST(dd AS DOUBLE) AS dd, CAST(ff AS DOUBLE) AS ff, CAST(valeur AS DOUBLE) AS valeur, CAST(vv AS DOUBLE) AS vv
    FROM pollution_archive
    WHERE date_indice IS NOT NULL AND rr6 >= 0 AND td >= 0 AND dd >= 0 AND ff >= 0 AND valeur >= 0 AND vv >= 0 AND qualificatif IN ('0', '1')
),
models AS (
    SELECT m.month, count(b.label) AS n_train, count(*) FILTER (b.label = 0) AS n0, count(*) FILTER (b.label = 1) AS n1,
        ln(sum(CASE WHEN b.label = 0 THEN b.rr6 ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 0 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.vv ELSE 0 END) + 6) AS rr60,
        ln(sum(CASE WHEN b.label = 0 THEN b.td ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 0 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.vv ELSE 0 END) + 6) AS td0,
        ln(sum(CASE WHEN b.label = 0 THEN b.dd ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 0 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.vv ELSE 0 END) + 6) AS dd0,
        ln(sum(CASE WHEN b.label = 0 THEN b.ff ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 0 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.vv ELSE 0 END) + 6) AS ff0,
        ln(sum(CASE WHEN b.label = 0 THEN b.valeur ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 0 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.vv ELSE 0 END) + 6) AS valeur0,
        ln(sum(CASE WHEN b.label = 0 THEN b.vv ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 0 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 0 THEN b.vv ELSE 0 END) + 6) AS vv0,
        ln(sum(CASE WHEN b.label = 1 THEN b.rr6 ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 1 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.vv ELSE 0 END) + 6) AS rr61,
        ln(sum(CASE WHEN b.label = 1 THEN b.td ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 1 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.vv ELSE 0 END) + 6) AS td1,
        ln(sum(CASE WHEN b.label = 1 THEN b.dd ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 1 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.vv ELSE 0 END) + 6) AS dd1,
        ln(sum(CASE WHEN b.label = 1 THEN b.ff ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 1 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.vv ELSE 0 END) + 6) AS ff1,
        ln(sum(CASE WHEN b.label = 1 THEN b.valeur ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 1 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.vv ELSE 0 END) + 6) AS valeur1,
        ln(sum(CASE WHEN b.label = 1 THEN b.vv ELSE 0 END) + 1) - ln(sum(CASE WHEN b.label = 1 THEN b.rr6 ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.td ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.dd ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.ff ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.valeur ELSE 0 END) + sum(CASE WHEN b.label = 1 THEN b.vv ELSE 0 END) + 6) AS vv1
    FROM (SELECT DISTINCT month FROM ex) m LEFT JOIN ex b ON b.month < m.month GROUP BY m.month
),
scored AS (
    SELECT e.month, n_train, label, CASE WHEN n0 > 0 AND n1 > 0 THEN CASE WHEN
        ln(n1 + 1) + e.rr6 * rr61 + e.td * td1 + e.dd * dd1 + e.ff * ff1 + e.valeur * valeur1 + e.vv * vv1 > ln(n0 + 1) + e.rr6 * rr60 + e.td * td0 + e.dd * dd0 + e.ff * ff0 + e.valeur * valeur0 + e.vv * vv0
        THEN 1 ELSE 0 END END AS guess
    FROM ex e JOIN models USING (month)
),
counts AS (
    SELECT month, any_value(n_train) AS n_train, count(*) AS n_test,
        CASE WHEN count(guess) > 0 THEN count(*) FILTER (label = 0 AND guess = 0) END AS c00, CASE WHEN count(guess) > 0 THEN count(*) FILTER (label = 0 AND guess = 1) END AS c01, CASE WHEN count(guess) > 0 THEN count(*) FILTER (label = 1 AND guess = 0) END AS c10, CASE WHEN count(guess) > 0 THEN count(*) FILTER (label = 1 AND guess = 1) END AS c11
    FROM scored GROUP BY month
)
SELECT *, (c00 + c11) / n_test AS accuracy, CASE WHEN c00 + c01 > 0 THEN c00 / (c00 + c01) END AS alert_recall FROM counts
