-- Month key, day key and file name of every valid reading day.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS day
    FROM synop_readings
)
SELECT DISTINCT day, strftime(day, '%Y%m') AS month_key, strftime(day, '%Y-%m-%d') AS day_key,
    'synop.' || strftime(day, '%Y%m') || '.csv.gz' AS file_name
FROM timed WHERE obs_time IS NOT NULL
