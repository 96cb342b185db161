-- Status of every reading: the first failing check, else ok.
SELECT numer_sta, date, source_file,
    CASE WHEN (CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END) IS NULL THEN 'bad_time'
         WHEN numer_sta NOT IN (SELECT insee FROM weather_sites) THEN 'unknown_station'
         WHEN (CASE WHEN pmer = 'mq' THEN 'mq' WHEN regexp_full_match(trim(pmer), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN tend = 'mq' THEN 'mq' WHEN regexp_full_match(trim(tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN cod_tend = 'mq' THEN 'mq' WHEN regexp_full_match(trim(cod_tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN rr6 = 'mq' THEN 'mq' WHEN regexp_full_match(trim(rr6), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN pres = 'mq' THEN 'mq' WHEN regexp_full_match(trim(pres), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN td = 'mq' THEN 'mq' WHEN regexp_full_match(trim(td), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN t = 'mq' THEN 'mq' WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN ff = 'mq' THEN 'mq' WHEN regexp_full_match(trim(ff), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN dd = 'mq' THEN 'mq' WHEN regexp_full_match(trim(dd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN u = 'mq' THEN 'mq' WHEN regexp_full_match(trim(u), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN vv = 'mq' THEN 'mq' WHEN regexp_full_match(trim(vv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN nbas = 'mq' THEN 'mq' WHEN regexp_full_match(trim(nbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' OR (CASE WHEN hbas = 'mq' THEN 'mq' WHEN regexp_full_match(trim(hbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END) = 'bad' THEN 'bad_value'
         WHEN pmer = 'mq' AND tend = 'mq' AND cod_tend = 'mq' AND rr6 = 'mq' AND pres = 'mq' AND td = 'mq' AND t = 'mq' AND ff = 'mq' AND dd = 'mq' AND u = 'mq' AND vv = 'mq' AND nbas = 'mq' AND hbas = 'mq' THEN 'no_measures'
         ELSE 'ok' END AS status
FROM synop_readings
