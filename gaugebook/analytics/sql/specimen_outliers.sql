WITH directed AS (
    SELECT *,
        upper(regexp_replace(test_direction, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS direction
    FROM specimen_results
    WHERE direction IN ('MD', 'TD')
),
centred AS (
    SELECT *, median(max_stress_mpa) OVER film AS group_median
    FROM directed
    WHERE extrusion_id <> '' AND isfinite(max_stress_mpa)
    WINDOW film AS (PARTITION BY extrusion_id, direction)
    QUALIFY count(*) OVER film >= 5
),
spread AS (
    SELECT *,
        median(abs(max_stress_mpa - group_median)) OVER (PARTITION BY extrusion_id, direction)
            AS mad
    FROM centred
)
SELECT source_file, processed_at, sample, extrusion_id, direction, max_stress_mpa, group_median,
    0.6745 * (max_stress_mpa - group_median) / mad AS score
FROM spread
WHERE mad > 0 AND abs(score) > 3.5
