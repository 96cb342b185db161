-- Every reading row with the station, time, 13 measure texts and file name, unchanged.
SELECT numer_sta, date, pmer, tend, cod_tend, rr6, pres, td, t, ff, dd, u, vv, nbas, hbas, source_file FROM synop_readings
