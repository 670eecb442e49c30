-- Training rows with negative precipitation and FFDI set to zero; NULL stays NULL.
SELECT
    region,
    row_index,
    date,
    lon,
    lat,
    year,
    month,
    day,
    area,
    fire,
    TEM_Max,
    TEM_Min,
    RHU_Min,
    CASE WHEN PRE_Time_2020 < 0 THEN 0.0 ELSE PRE_Time_2020 END AS PRE_Time_2020,
    WIN_S_Max,
    yth1,
    yth10,
    yth100,
    yth1000,
    kb,
    erc,
    sc,
    bi,
    p,
    FFMC,
    DMC,
    DC,
    FWI,
    ISI,
    BUI,
    DSR,
    CASE WHEN FFDI < 0 THEN 0.0 ELSE FFDI END AS FFDI,
    ic,
    fuel_moisture,
    soil_moisture,
    Snow_Depth,
    Alti
FROM samples
