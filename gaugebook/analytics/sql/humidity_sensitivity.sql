WITH directed AS (
    SELECT *,
        upper(regexp_replace(test_direction, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS direction
    FROM specimen_results
    WHERE direction IN ('MD', 'TD')
),
points AS (
    SELECT pellet_id, direction, youngs_modulus_mpa AS y, relative_humidity_pct AS x
    FROM directed
    WHERE pellet_id <> '' AND isfinite(y) AND y > 0 AND x BETWEEN 0 AND 100
)
SELECT pellet_id, direction, count(*) AS n,
    CASE WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END AS slope,
    regr_intercept(y, x) + 50 * regr_slope(y, x) AS modulus_at_50,
    CASE WHEN min(y) < max(y) THEN corr(y, x) END AS correlation
FROM points
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
