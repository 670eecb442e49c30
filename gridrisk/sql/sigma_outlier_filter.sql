-- Training rows inside their region's mean +- 3 sample deviations on every measure.
WITH s AS (
    SELECT region,
        avg(TEM_Max) AS mu_TEM_Max, stddev_samp(TEM_Max) AS sd_TEM_Max,
        avg(TEM_Min) AS mu_TEM_Min, stddev_samp(TEM_Min) AS sd_TEM_Min,
        avg(RHU_Min) AS mu_RHU_Min, stddev_samp(RHU_Min) AS sd_RHU_Min,
        avg(PRE_Time_2020) AS mu_PRE_Time_2020, stddev_samp(PRE_Time_2020) AS sd_PRE_Time_2020,
        avg(WIN_S_Max) AS mu_WIN_S_Max, stddev_samp(WIN_S_Max) AS sd_WIN_S_Max,
        avg(yth1) AS mu_yth1, stddev_samp(yth1) AS sd_yth1,
        avg(yth10) AS mu_yth10, stddev_samp(yth10) AS sd_yth10,
        avg(yth100) AS mu_yth100, stddev_samp(yth100) AS sd_yth100,
        avg(yth1000) AS mu_yth1000, stddev_samp(yth1000) AS sd_yth1000,
        avg(kb) AS mu_kb, stddev_samp(kb) AS sd_kb,
        avg(erc) AS mu_erc, stddev_samp(erc) AS sd_erc,
        avg(sc) AS mu_sc, stddev_samp(sc) AS sd_sc,
        avg(bi) AS mu_bi, stddev_samp(bi) AS sd_bi,
        avg(p) AS mu_p, stddev_samp(p) AS sd_p,
        avg(FFMC) AS mu_FFMC, stddev_samp(FFMC) AS sd_FFMC,
        avg(DMC) AS mu_DMC, stddev_samp(DMC) AS sd_DMC,
        avg(DC) AS mu_DC, stddev_samp(DC) AS sd_DC,
        avg(FWI) AS mu_FWI, stddev_samp(FWI) AS sd_FWI,
        avg(ISI) AS mu_ISI, stddev_samp(ISI) AS sd_ISI,
        avg(BUI) AS mu_BUI, stddev_samp(BUI) AS sd_BUI,
        avg(DSR) AS mu_DSR, stddev_samp(DSR) AS sd_DSR,
        avg(FFDI) AS mu_FFDI, stddev_samp(FFDI) AS sd_FFDI,
        avg(ic) AS mu_ic, stddev_samp(ic) AS sd_ic
    FROM samples GROUP BY region
)
SELECT
    t.region,
    t.row_index,
    t.date,
    t.lon,
    t.lat,
    t.year,
    t.month,
    t.day,
    t.area,
    t.fire,
    t.TEM_Max,
    t.TEM_Min,
    t.RHU_Min,
    t.PRE_Time_2020,
    t.WIN_S_Max,
    t.yth1,
    t.yth10,
    t.yth100,
    t.yth1000,
    t.kb,
    t.erc,
    t.sc,
    t.bi,
    t.p,
    t.FFMC,
    t.DMC,
    t.DC,
    t.FWI,
    t.ISI,
    t.BUI,
    t.DSR,
    t.FFDI,
    t.ic,
    t.fuel_moisture,
    t.soil_moisture,
    t.Snow_Depth,
    t.Alti
FROM samples t JOIN s USING (region)
WHERE NOT (
    coalesce(TEM_Max < mu_TEM_Max - 3 * sd_TEM_Max OR TEM_Max > mu_TEM_Max + 3 * sd_TEM_Max, false)
    OR coalesce(TEM_Min < mu_TEM_Min - 3 * sd_TEM_Min OR TEM_Min > mu_TEM_Min + 3 * sd_TEM_Min, false)
    OR coalesce(RHU_Min < mu_RHU_Min - 3 * sd_RHU_Min OR RHU_Min > mu_RHU_Min + 3 * sd_RHU_Min, false)
    OR coalesce(PRE_Time_2020 < mu_PRE_Time_2020 - 3 * sd_PRE_Time_2020 OR PRE_Time_2020 > mu_PRE_Time_2020 + 3 * sd_PRE_Time_2020, false)
    OR coalesce(WIN_S_Max < mu_WIN_S_Max - 3 * sd_WIN_S_Max OR WIN_S_Max > mu_WIN_S_Max + 3 * sd_WIN_S_Max, false)
    OR coalesce(yth1 < mu_yth1 - 3 * sd_yth1 OR yth1 > mu_yth1 + 3 * sd_yth1, false)
    OR coalesce(yth10 < mu_yth10 - 3 * sd_yth10 OR yth10 > mu_yth10 + 3 * sd_yth10, false)
    OR coalesce(yth100 < mu_yth100 - 3 * sd_yth100 OR yth100 > mu_yth100 + 3 * sd_yth100, false)
    OR coalesce(yth1000 < mu_yth1000 - 3 * sd_yth1000 OR yth1000 > mu_yth1000 + 3 * sd_yth1000, false)
    OR coalesce(kb < mu_kb - 3 * sd_kb OR kb > mu_kb + 3 * sd_kb, false)
    OR coalesce(erc < mu_erc - 3 * sd_erc OR erc > mu_erc + 3 * sd_erc, false)
    OR coalesce(sc < mu_sc - 3 * sd_sc OR sc > mu_sc + 3 * sd_sc, false)
    OR coalesce(bi < mu_bi - 3 * sd_bi OR bi > mu_bi + 3 * sd_bi, false)
    OR coalesce(p < mu_p - 3 * sd_p OR p > mu_p + 3 * sd_p, false)
    OR coalesce(FFMC < mu_FFMC - 3 * sd_FFMC OR FFMC > mu_FFMC + 3 * sd_FFMC, false)
    OR coalesce(DMC < mu_DMC - 3 * sd_DMC OR DMC > mu_DMC + 3 * sd_DMC, false)
    OR coalesce(DC < mu_DC - 3 * sd_DC OR DC > mu_DC + 3 * sd_DC, false)
    OR coalesce(FWI < mu_FWI - 3 * sd_FWI OR FWI > mu_FWI + 3 * sd_FWI, false)
    OR coalesce(ISI < mu_ISI - 3 * sd_ISI OR ISI > mu_ISI + 3 * sd_ISI, false)
    OR coalesce(BUI < mu_BUI - 3 * sd_BUI OR BUI > mu_BUI + 3 * sd_BUI, false)
    OR coalesce(DSR < mu_DSR - 3 * sd_DSR OR DSR > mu_DSR + 3 * sd_DSR, false)
    OR coalesce(FFDI < mu_FFDI - 3 * sd_FFDI OR FFDI > mu_FFDI + 3 * sd_FFDI, false)
    OR coalesce(ic < mu_ic - 3 * sd_ic OR ic > mu_ic + 3 * sd_ic, false)
)
