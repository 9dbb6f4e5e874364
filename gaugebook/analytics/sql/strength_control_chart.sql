WITH directed AS (
    SELECT *,
        upper(regexp_replace(test_direction, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS direction
    FROM specimen_results
    WHERE direction IN ('MD', 'TD')
),
tested AS (
    SELECT pellet_id, direction, timestamp_start::DATE AS test_date, max_stress_mpa AS x
    FROM directed
    WHERE pellet_id <> '' AND timestamp_start IS NOT NULL AND isfinite(max_stress_mpa)
),
days AS (
    SELECT pellet_id, direction, test_date, count(*) AS n,
        if(min(x) = max(x), min(x), avg(x)) AS mean
    FROM tested
    GROUP BY ALL
),
baselines AS (
    SELECT days.*, count(x) AS baseline_n,
        CASE WHEN count(x) >= 10 THEN if(min(x) = max(x), min(x), avg(x)) END AS baseline_mean,
        CASE WHEN count(x) >= 10 THEN if(min(x) = max(x), 0, stddev_samp(x)) END AS baseline_sd
    FROM days
    LEFT JOIN tested
        ON tested.pellet_id = days.pellet_id AND tested.direction = days.direction
        AND tested.test_date BETWEEN days.test_date - 90 AND days.test_date - 1
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN baseline_n < 10 THEN 'no_baseline'
        WHEN baseline_mean - mean > 3 * baseline_sd / sqrt(n) THEN 'low'
        WHEN mean - baseline_mean > 3 * baseline_sd / sqrt(n) THEN 'high'
        ELSE 'ok'
    END AS verdict
FROM baselines
