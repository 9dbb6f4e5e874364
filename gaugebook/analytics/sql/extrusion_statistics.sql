WITH directed AS (
    SELECT *,
        upper(regexp_replace(test_direction, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS direction
    FROM specimen_results
    WHERE direction IN ('MD', 'TD')
)
SELECT extrusion_id, direction, column_name, count(*) AS n, avg(value) AS mean,
    CASE WHEN count(*) > 1 AND min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS sd,
    min(value) AS min_value, max(value) AS max_value
FROM directed UNPIVOT (value FOR column_name IN (
    youngs_modulus_mpa, offset_yield_mpa, max_load_n, max_stress_mpa, break_pct, toughness_mpa,
    sample_thickness_mm, relative_humidity_pct
))
WHERE extrusion_id <> '' AND isfinite(value)
GROUP BY ALL
