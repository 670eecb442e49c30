-- Year, week and covered date interval of every weekly raster file.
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
)
SELECT file_path, year, week, start_date, end_date FROM wk
