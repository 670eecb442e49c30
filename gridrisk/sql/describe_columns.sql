-- Count, mean, sample deviation, min, interpolated quartiles and max per region and measure.
WITH base AS (SELECT region, TEM_Max, TEM_Min, RHU_Min, PRE_Time_2020, WIN_S_Max, yth1, yth10, yth100, yth1000, kb, erc, sc, bi, p, FFMC, DMC, DC, FWI, ISI, BUI, DSR, FFDI, ic FROM samples),
long AS (
    SELECT * FROM base UNPIVOT INCLUDE NULLS (value FOR column_name IN (TEM_Max, TEM_Min, RHU_Min, PRE_Time_2020, WIN_S_Max, yth1, yth10, yth100, yth1000, kb, erc, sc, bi, p, FFMC, DMC, DC, FWI, ISI, BUI, DSR, FFDI, ic))
)
SELECT region, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max
FROM long GROUP BY region, column_name
