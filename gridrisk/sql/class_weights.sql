-- Class counts per region with fixed (2, 1) and balanced weights.
SELECT region,
    count(*) FILTER (WHERE fire = 1) AS n_pos,
    count(*) FILTER (WHERE fire = 0) AS n_neg,
    2.0 AS weight_pos, 1.0 AS weight_neg,
    (count(*) FILTER (WHERE fire = 0)) / CAST(count(*) FILTER (WHERE fire IN (0, 1)) AS DOUBLE) AS balanced_pos,
    (count(*) FILTER (WHERE fire = 1)) / CAST(count(*) FILTER (WHERE fire IN (0, 1)) AS DOUBLE) AS balanced_neg
FROM samples GROUP BY region
