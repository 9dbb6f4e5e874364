WITH loaded AS (
    SELECT * REPLACE (sample::VARCHAR AS sample, timestamp_start::VARCHAR AS timestamp_start),
        strftime(make_timestamp(epoch_us(processed_at)), '%Y-%m') AS load_month
    FROM specimen_results
)
SELECT load_month, column_name, count(*) AS row_count, count(*) - count(value) AS missing,
    count(DISTINCT value) AS distinct_values,
    count(*) FILTER (NOT isfinite(value)) AS non_finite,
    count(*) FILTER (isfinite(value) AND value <= 0) AS not_positive,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM loaded UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    youngs_modulus_mpa, offset_yield_mpa, max_load_n, max_stress_mpa, break_pct, toughness_mpa,
    sample_thickness_mm, relative_humidity_pct
))
GROUP BY load_month, column_name
UNION ALL
SELECT load_month, column_name, count(*), count(*) - count(nullif(value, '')),
    count(DISTINCT nullif(value, '')), NULL, NULL, NULL, NULL
FROM loaded UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sample, timestamp_start, pellet_id, extrusion_id, test_direction, sample_number, notes,
    user_initials
))
GROUP BY load_month, column_name
