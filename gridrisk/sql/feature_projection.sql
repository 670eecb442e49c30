-- Training rows projected to model keys, the 23 measures and the label.
SELECT
    region,
    date,
    lon,
    lat,
    year,
    month,
    day,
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
    fire
FROM samples
