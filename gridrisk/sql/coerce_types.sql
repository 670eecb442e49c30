-- Fire points with typed time and coordinates; bad text becomes NULL.
SELECT point_id, satellite,
    CASE WHEN regexp_full_match(fire_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(fire_time, '%Y-%m-%d %H:%M:%S') END AS fire_time,
    CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
    confidence, land_type, note
FROM fire_points
