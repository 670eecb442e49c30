-- Accuracy and class-1 precision, recall and F1 of the FFDI > 15 rule per region.
WITH p AS (
    SELECT region, fire, CASE WHEN FFDI > 15 THEN 1 ELSE 0 END AS pred FROM samples
),
c AS (
    SELECT region, count(*) AS n,
        count(*) FILTER (WHERE fire = 1 AND pred = 1) AS tp,
        count(*) FILTER (WHERE fire = 0 AND pred = 1) AS fp,
        count(*) FILTER (WHERE fire = 1 AND pred = 0) AS fn,
        count(*) FILTER (WHERE fire = 0 AND pred = 0) AS tn
    FROM p GROUP BY region
)
SELECT region, n, tp, fp, fn, tn,
    CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / CAST(n AS DOUBLE) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / CAST(tp + fp AS DOUBLE) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / CAST(tp + fn AS DOUBLE) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / CAST(2 * tp + fp + fn AS DOUBLE) END AS f1
FROM c
