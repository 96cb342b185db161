-- Labelled examples with their six features and the feature list.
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
)
SELECT *, [rr6, td, dd, ff, valeur, vv]::DOUBLE[] AS features FROM ex
