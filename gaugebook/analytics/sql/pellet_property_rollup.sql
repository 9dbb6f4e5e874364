SELECT
    CASE grouping(pellet_id, extrusion_id) WHEN 0 THEN 'extrusion' WHEN 1 THEN 'pellet' ELSE 'total'
    END AS grain,
    pellet_id, extrusion_id, count(*) AS specimens, count(DISTINCT source_file) AS reports,
    avg(youngs_modulus_mpa) FILTER (isfinite(youngs_modulus_mpa)) AS mean_modulus,
    avg(max_stress_mpa) FILTER (isfinite(max_stress_mpa)) AS mean_strength,
    avg(break_pct) FILTER (isfinite(break_pct)) AS mean_break,
    avg(toughness_mpa) FILTER (isfinite(toughness_mpa)) AS mean_toughness
FROM specimen_results
GROUP BY ROLLUP (pellet_id, extrusion_id)
