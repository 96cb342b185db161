-- Test examples by actual and predicted class, zero-filled.
WITH ex AS (
    SELECT insee, date_indice, CAST(qualificatif AS DOUBLE) AS label,
        CAST(rr6 AS DOUBLE) AS rr6, CAST(td AS DOUBLE) AS td, CAST(dd AS DOUBLE) AS dd, CAST(ff AS DOUBLE) AS ff, CAST(valeur AS DOUBLE) AS valeur, CAST(vv AS DOUBLE) AS vv
    FROM pollution_archive
    WHERE rr6 IS NOT NULL AND rr6 >= 0 AND td IS NOT NULL AND td >= 0 AND dd IS NOT NULL AND dd >= 0 AND ff IS NOT NULL AND ff >= 0 AND valeur IS NOT NULL AND valeur >= 0 AND vv IS NOT NULL AND vv >= 0 AND qualificatif IN ('0', '1')
),
split AS (
    SELECT *, CASE WHEN CAST(('0x' || substr(md5('13|' || coalesce(insee, '') || '|' ||
        coalesce(strftime(date_indice, '%Y-%m-%d'), '')), 1, 8)) AS BIGINT) % 100 < 85
        THEN 'train' ELSE 'test' END AS split
    FROM ex
),
sums AS (SELECT CAST(label AS INTEGER) AS class, count(*) AS n, sum(rr6) AS s_rr6, sum(td) AS s_td, sum(dd) AS s_dd, sum(ff) AS s_ff, sum(valeur) AS s_valeur, sum(vv) AS s_vv FROM split WHERE split = 'train' GROUP BY 1),
params AS (
    SELECT class, n, ln(n + 1) - ln((SELECT sum(n) FROM sums) + 2) AS prior,
        ln(s_rr6 + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_rr6, ln(s_td + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_td, ln(s_dd + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_dd, ln(s_ff + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_ff, ln(s_valeur + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_valeur, ln(s_vv + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_vv
    FROM sums
),
p0 AS (SELECT * FROM params WHERE class = 0),
p1 AS (SELECT * FROM params WHERE class = 1),
scored AS (
    SELECT x.*, p0.prior + x.rr6 * p0.theta_rr6 + x.td * p0.theta_td + x.dd * p0.theta_dd + x.ff * p0.theta_ff + x.valeur * p0.theta_valeur + x.vv * p0.theta_vv AS s0, p1.prior + x.rr6 * p1.theta_rr6 + x.td * p1.theta_td + x.dd * p1.theta_dd + x.ff * p1.theta_ff + x.valeur * p1.theta_valeur + x.vv * p1.theta_vv AS s1
    FROM split x, p0, p1
),
t AS (SELECT CAST(label AS INTEGER) AS label, CAST(CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS INTEGER) AS prediction FROM scored WHERE split = 'test')
SELECT a.label, p.prediction, count(t.label) AS n
FROM (VALUES (0), (1)) a(label) CROSS JOIN (VALUES (0), (1)) p(prediction)
LEFT JOIN t ON t.label = a.label AND t.prediction = p.prediction GROUP BY 1, 2
