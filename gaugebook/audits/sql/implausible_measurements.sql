WITH quantities AS (
    SELECT source_file, processed_at, sample,
        if(isfinite(max_stress_mpa) AND max_stress_mpa > 0, max_stress_mpa, NULL) AS strength,
        CASE WHEN isfinite(offset_yield_mpa) AND offset_yield_mpa > 0
            THEN offset_yield_mpa / strength
        END AS yield_over_strength,
        CASE WHEN isfinite(toughness_mpa + break_pct) AND least(toughness_mpa, break_pct) > 0
            THEN 100 * toughness_mpa / strength / break_pct
        END AS curve_fullness,
        CASE
            WHEN isfinite(max_load_n + sample_thickness_mm)
                AND least(max_load_n, sample_thickness_mm) > 0
            THEN max_load_n / strength / sample_thickness_mm
        END AS implied_width_mm,
        relative_humidity_pct AS humidity_pct
    FROM specimen_results
),
ranges (rule, low, high) AS (
    VALUES ('yield_over_strength', 0e0, 1e0), ('curve_fullness', 0, 1), ('implied_width_mm', 4, 50),
        ('humidity_pct', 0, 100)
)
SELECT source_file, processed_at, sample, rule, value, low, high
FROM quantities UNPIVOT (
    value FOR rule IN (yield_over_strength, curve_fullness, implied_width_mm, humidity_pct)
) JOIN ranges USING (rule)
WHERE value NOT BETWEEN low AND high
UNION ALL
SELECT source_file, processed_at, sample, rule, value, nextafter(0e0, 1e0),
    nextafter('inf'::DOUBLE, 0e0)
FROM specimen_results UNPIVOT (
    value FOR rule IN (
        youngs_modulus_mpa, offset_yield_mpa, max_load_n, max_stress_mpa, break_pct, toughness_mpa,
        sample_thickness_mm
    )
)
WHERE NOT (isfinite(value) AND value > 0)
