WITH directed AS (
    SELECT *,
        upper(regexp_replace(test_direction, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS direction
    FROM specimen_results
    WHERE direction IN ('MD', 'TD')
),
centred AS (
    SELECT pellet_id, direction, extrusion_id, max_stress_mpa AS x,
        avg(max_stress_mpa) OVER film AS film_mean,
        min(max_stress_mpa) OVER film = max(max_stress_mpa) OVER film AS constant,
        avg(max_stress_mpa) OVER (PARTITION BY pellet_id, direction) AS overall_mean
    FROM directed
    WHERE pellet_id <> '' AND extrusion_id <> '' AND isfinite(max_stress_mpa)
    WINDOW film AS (PARTITION BY pellet_id, direction, extrusion_id)
)
SELECT pellet_id, direction, count(DISTINCT extrusion_id) AS extrusions, count(*) AS n,
    sum((x - film_mean) ** 2) / (n - extrusions) AS ms_within,
    sum((film_mean - overall_mean) ** 2) / (extrusions - 1) AS ms_between,
    CASE WHEN NOT bool_and(constant) THEN ms_between / ms_within END AS f_ratio
FROM centred
GROUP BY pellet_id, direction
HAVING extrusions >= 2 AND n > extrusions
