-- Training rows without a NULL in any column.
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
WHERE region IS NOT NULL
  AND row_index IS NOT NULL
  AND date IS NOT NULL
  AND lon IS NOT NULL
  AND lat IS NOT NULL
  AND year IS NOT NULL
  AND month IS NOT NULL
  AND day IS NOT NULL
  AND area IS NOT NULL
  AND fire IS NOT NULL
  AND TEM_Max IS NOT NULL
  AND TEM_Min IS NOT NULL
  AND RHU_Min IS NOT NULL
  AND PRE_Time_2020 IS NOT NULL
  AND WIN_S_Max IS NOT NULL
  AND yth1 IS NOT NULL
  AND yth10 IS NOT NULL
  AND yth100 IS NOT NULL
  AND yth1000 IS NOT NULL
  AND kb IS NOT NULL
  AND erc IS NOT NULL
  AND sc IS NOT NULL
  AND bi IS NOT NULL
  AND p IS NOT NULL
  AND FFMC IS NOT NULL
  AND DMC IS NOT NULL
  AND DC IS NOT NULL
  AND FWI IS NOT NULL
  AND ISI IS NOT NULL
  AND BUI IS NOT NULL
  AND DSR IS NOT NULL
  AND FFDI IS NOT NULL
  AND ic IS NOT NULL
  AND fuel_moisture IS NOT NULL
  AND soil_moisture IS NOT NULL
  AND Snow_Depth IS NOT NULL
  AND Alti IS NOT NULL
