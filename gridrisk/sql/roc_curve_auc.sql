-- ROC points at every distinct FFDI and the trapezoid AUC per region.
WITH per AS (
    SELECT region, FFDI AS threshold,
        count(*) FILTER (WHERE fire = 1) AS p, count(*) FILTER (WHERE fire = 0) AS n
    FROM samples WHERE FFDI IS NOT NULL GROUP BY region, FFDI
),
cum AS (
    SELECT region, threshold,
        sum(p) OVER (PARTITION BY region ORDER BY threshold DESC) AS tp,
        sum(n) OVER (PARTITION BY region ORDER BY threshold DESC) AS fp,
        sum(p) OVER (PARTITION BY region) AS tot_p,
        sum(n) OVER (PARTITION BY region) AS tot_n
    FROM per
),
pts AS (
    SELECT region, threshold,
        CASE WHEN tot_n > 0 THEN fp / CAST(tot_n AS DOUBLE) END AS fpr,
        CASE WHEN tot_p > 0 THEN tp / CAST(tot_p AS DOUBLE) END AS tpr
    FROM cum
),
seg AS (
    SELECT *, (fpr - coalesce(lag(fpr) OVER (PARTITION BY region ORDER BY threshold DESC), 0))
            * (tpr + coalesce(lag(tpr) OVER (PARTITION BY region ORDER BY threshold DESC), 0)) / 2 AS a
    FROM pts
)
SELECT region, threshold, fpr, tpr, sum(a) OVER (PARTITION BY region) AS auc FROM seg
