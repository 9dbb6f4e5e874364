WITH latest_loads AS (
    SELECT *
    FROM specimen_results
    QUALIFY processed_at = max(processed_at) OVER (PARTITION BY source_file)
)
SELECT sample, youngs_modulus_mpa, offset_yield_mpa, max_load_n, max_stress_mpa, break_pct,
    toughness_mpa, timestamp_start, pellet_id, extrusion_id, test_direction, sample_number,
    sample_thickness_mm, relative_humidity_pct, notes, user_initials,
    first(source_file ORDER BY processed_at, source_file) AS source_file,
    min(processed_at) AS processed_at, count(*) AS copies
FROM latest_loads
GROUP BY ALL
