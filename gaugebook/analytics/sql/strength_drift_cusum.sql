WITH RECURSIVE directed AS (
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
materials AS (
    SELECT pellet_id, direction, avg(x) AS overall_mean, stddev_samp(x) AS overall_sd
    FROM tested
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(x) < max(x)
),
days AS MATERIALIZED (
    SELECT pellet_id, direction, test_date, avg(x) AS mean,
        (overall_mean - avg(x)) / overall_sd AS shortfall,
        row_number() OVER (PARTITION BY pellet_id, direction ORDER BY test_date) AS day_no
    FROM tested JOIN materials USING (pellet_id, direction)
    GROUP BY pellet_id, direction, test_date, overall_mean, overall_sd
),
sums AS (
    SELECT *, greatest(0, shortfall - 0.5) AS cusum FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.*, greatest(0, if(cusum > 4, 0, cusum) + days.shortfall - 0.5)
    FROM sums JOIN days
        ON days.pellet_id = sums.pellet_id AND days.direction = sums.direction
        AND days.day_no = sums.day_no + 1
)
SELECT pellet_id, direction, test_date, mean, cusum, cusum > 4 AS alarm
FROM sums
