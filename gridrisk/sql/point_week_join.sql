-- Fire points matched to every weekly raster whose week contains their time.
WITH f AS (
    SELECT file_path,
        CAST(substr(regexp_extract(file_path, '[^/]*$'), 1, 4) AS INT) AS year,
        CAST(nullif(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^[^w]*w([0-9]+)', 1), '') AS INT) AS week
    FROM (SELECT DISTINCT file_path FROM raster_cells)
),
wk AS (
    SELECT file_path, year, week,
        CAST(make_date(year, 1, 1) + to_days(7 * (week - 1)) AS DATE) AS start_date,
        CAST(least(make_date(year, 1, 1) + to_days(7 * week), make_date(year, 12, 31)) AS DATE) AS end_date
    FROM f
),
pts AS (
    SELECT point_id, CASE WHEN regexp_full_match(fire_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(fire_time, '%Y-%m-%d %H:%M:%S') END AS fire_time FROM fire_points
)
SELECT point_id, fire_time, file_path, year, week
FROM pts JOIN wk
  ON fire_time >= CAST(start_date AS TIMESTAMP) AND fire_time < CAST(end_date AS TIMESTAMP)
