-- Training rows outside 2017 and outside April and May.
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
    PRE_Time_2020,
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
    FFDI,
    ic,
    fuel_moisture,
    soil_moisture,
    Snow_Depth,
    Alti
FROM samples
WHERE year <> 2017 AND month NOT IN (4, 5)
