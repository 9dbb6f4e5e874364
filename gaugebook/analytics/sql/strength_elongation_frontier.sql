WITH directed AS (
    SELECT *,
        upper(regexp_replace(test_direction, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS direction
    FROM specimen_results
    WHERE direction IN ('MD', 'TD')
),
candidates AS (
    SELECT direction, extrusion_id, count(*) AS n,
        list_sort(list(max_stress_mpa))[(count(*) + 1) // 2] AS strength,
        list_sort(list(break_pct))[(count(*) + 1) // 2] AS elongation
    FROM directed
    WHERE extrusion_id <> '' AND isfinite(max_stress_mpa) AND isfinite(break_pct)
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *
FROM candidates film
WHERE NOT EXISTS (
    SELECT 1
    FROM candidates rival
    WHERE rival.direction = film.direction
        AND rival.strength >= film.strength AND rival.elongation >= film.elongation
        AND (rival.strength > film.strength OR rival.elongation > film.elongation)
)
