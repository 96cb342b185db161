-- Readings of site stations with a commune whose parsed day lies in 2019.
SELECT numer_sta, date, pmer, tend, cod_tend, rr6, pres, td, t, ff, dd, u, vv, nbas, hbas, source_file FROM synop_readings
WHERE numer_sta IN (SELECT insee FROM weather_sites WHERE commune IS NOT NULL)
  AND CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
