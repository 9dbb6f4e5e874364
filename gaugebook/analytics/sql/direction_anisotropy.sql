WITH directed AS (
    SELECT *,
        upper(regexp_replace(test_direction, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS direction
    FROM specimen_results
    WHERE direction IN ('MD', 'TD')
),
sides AS (
    SELECT extrusion_id, direction, column_name, count(*) AS n, avg(value) AS mean,
        CASE WHEN min(value) = max(value) THEN 0 ELSE var_samp(value) END AS variance
    FROM directed UNPIVOT (value FOR column_name IN (
        youngs_modulus_mpa, offset_yield_mpa, max_load_n, max_stress_mpa, break_pct, toughness_mpa
    ))
    WHERE extrusion_id <> '' AND isfinite(value) AND value > 0
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT extrusion_id, column_name, md.n AS md_n, td.n AS td_n, md.mean AS md_mean,
    td.mean AS td_mean, md.mean / td.mean AS ratio,
    sqrt(md.variance / md.n + td.variance / td.n) AS std_error,
    std_error > 0 AND abs(md.mean - td.mean) > 2 * std_error AS differs
FROM sides md JOIN sides td USING (extrusion_id, column_name)
WHERE md.direction = 'MD' AND td.direction = 'TD'
