-- Rows of the monthly files from 2017-12 up to, not including, 2020-02.
SELECT numer_sta, date, pmer, tend, cod_tend, rr6, pres, td, t, ff, dd, u, vv, nbas, hbas, source_file, CAST(try_strptime(regexp_extract(source_file, '([0-9]{6})', 1) || '01', '%Y%m%d') AS DATE) AS file_month FROM synop_readings
WHERE CAST(try_strptime(regexp_extract(source_file, '([0-9]{6})', 1) || '01', '%Y%m%d') AS DATE) >= DATE '2017-12-01' AND CAST(try_strptime(regexp_extract(source_file, '([0-9]{6})', 1) || '01', '%Y%m%d') AS DATE) < DATE '2020-02-01'
