-- The 23 measures standardised by region mean and population deviation (0 counts as 1).
SELECT region, row_index, date,
    (TEM_Max - avg(TEM_Max) OVER w) / CASE WHEN coalesce(stddev_pop(TEM_Max) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(TEM_Max) OVER w END AS TEM_Max,
    (TEM_Min - avg(TEM_Min) OVER w) / CASE WHEN coalesce(stddev_pop(TEM_Min) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(TEM_Min) OVER w END AS TEM_Min,
    (RHU_Min - avg(RHU_Min) OVER w) / CASE WHEN coalesce(stddev_pop(RHU_Min) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(RHU_Min) OVER w END AS RHU_Min,
    (PRE_Time_2020 - avg(PRE_Time_2020) OVER w) / CASE WHEN coalesce(stddev_pop(PRE_Time_2020) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(PRE_Time_2020) OVER w END AS PRE_Time_2020,
    (WIN_S_Max - avg(WIN_S_Max) OVER w) / CASE WHEN coalesce(stddev_pop(WIN_S_Max) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(WIN_S_Max) OVER w END AS WIN_S_Max,
    (yth1 - avg(yth1) OVER w) / CASE WHEN coalesce(stddev_pop(yth1) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(yth1) OVER w END AS yth1,
    (yth10 - avg(yth10) OVER w) / CASE WHEN coalesce(stddev_pop(yth10) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(yth10) OVER w END AS yth10,
    (yth100 - avg(yth100) OVER w) / CASE WHEN coalesce(stddev_pop(yth100) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(yth100) OVER w END AS yth100,
    (yth1000 - avg(yth1000) OVER w) / CASE WHEN coalesce(stddev_pop(yth1000) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(yth1000) OVER w END AS yth1000,
    (kb - avg(kb) OVER w) / CASE WHEN coalesce(stddev_pop(kb) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(kb) OVER w END AS kb,
    (erc - avg(erc) OVER w) / CASE WHEN coalesce(stddev_pop(erc) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(erc) OVER w END AS erc,
    (sc - avg(sc) OVER w) / CASE WHEN coalesce(stddev_pop(sc) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(sc) OVER w END AS sc,
    (bi - avg(bi) OVER w) / CASE WHEN coalesce(stddev_pop(bi) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(bi) OVER w END AS bi,
    (p - avg(p) OVER w) / CASE WHEN coalesce(stddev_pop(p) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(p) OVER w END AS p,
    (FFMC - avg(FFMC) OVER w) / CASE WHEN coalesce(stddev_pop(FFMC) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(FFMC) OVER w END AS FFMC,
    (DMC - avg(DMC) OVER w) / CASE WHEN coalesce(stddev_pop(DMC) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(DMC) OVER w END AS DMC,
    (DC - avg(DC) OVER w) / CASE WHEN coalesce(stddev_pop(DC) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(DC) OVER w END AS DC,
    (FWI - avg(FWI) OVER w) / CASE WHEN coalesce(stddev_pop(FWI) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(FWI) OVER w END AS FWI,
    (ISI - avg(ISI) OVER w) / CASE WHEN coalesce(stddev_pop(ISI) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(ISI) OVER w END AS ISI,
    (BUI - avg(BUI) OVER w) / CASE WHEN coalesce(stddev_pop(BUI) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(BUI) OVER w END AS BUI,
    (DSR - avg(DSR) OVER w) / CASE WHEN coalesce(stddev_pop(DSR) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(DSR) OVER w END AS DSR,
    (FFDI - avg(FFDI) OVER w) / CASE WHEN coalesce(stddev_pop(FFDI) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(FFDI) OVER w END AS FFDI,
    (ic - avg(ic) OVER w) / CASE WHEN coalesce(stddev_pop(ic) OVER w, 0) = 0 THEN 1.0 ELSE stddev_pop(ic) OVER w END AS ic
FROM samples
WINDOW w AS (PARTITION BY region)
