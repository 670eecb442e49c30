-- Point-biserial correlation of each measure with the label and whether |r| >= 0.1.
WITH base AS (SELECT region, fire, TEM_Max, TEM_Min, RHU_Min, PRE_Time_2020, WIN_S_Max, yth1, yth10, yth100, yth1000, kb, erc, sc, bi, p, FFMC, DMC, DC, FWI, ISI, BUI, DSR, FFDI, ic FROM samples),
long AS (
    SELECT * FROM base UNPIVOT INCLUDE NULLS (value FOR column_name IN (TEM_Max, TEM_Min, RHU_Min, PRE_Time_2020, WIN_S_Max, yth1, yth10, yth100, yth1000, kb, erc, sc, bi, p, FFMC, DMC, DC, FWI, ISI, BUI, DSR, FFDI, ic))
),
s AS (
    SELECT region, column_name,
        covar_samp(value, fire) AS cv,
        stddev_samp(value) AS sx,
        stddev_samp(CASE WHEN value IS NOT NULL THEN fire END) AS sy,
        count(value) AS n
    FROM long GROUP BY region, column_name
),
r AS (
    SELECT region, column_name,
        CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN cv / (sx * sy) END AS r
    FROM s
)
SELECT region, column_name, r, coalesce(abs(r) >= 0.1, false) AS selected FROM r
