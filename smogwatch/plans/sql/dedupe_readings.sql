-- Distinct reading rows with their number of copies.
SELECT numer_sta, date, pmer, tend, cod_tend, rr6, pres, td, t, ff, dd, u, vv, nbas, hbas, ww, raf10, source_file, count(*) AS copies FROM synop_readings GROUP BY ALL
