WITH loads AS (
    SELECT *, row_number() OVER in_order AS load_no, lead(processed_at) OVER in_order AS next_load
    FROM (SELECT DISTINCT source_file, processed_at FROM specimen_results)
    WINDOW in_order AS (PARTITION BY source_file ORDER BY processed_at)
),
states AS (
    SELECT source_file, sample, processed_at, load_no, next_load,
        list_sort(list(struct_pack(
            youngs_modulus_mpa, offset_yield_mpa, max_load_n, max_stress_mpa, break_pct,
            toughness_mpa, timestamp_start, pellet_id, extrusion_id, test_direction, sample_number,
            sample_thickness_mm, relative_humidity_pct, notes, user_initials
        ))) AS state
    FROM (SELECT DISTINCT * FROM specimen_results) JOIN loads USING (source_file, processed_at)
    GROUP BY ALL
),
steps AS (
    SELECT *,
        coalesce(lag(load_no) OVER in_order = load_no - 1, false)
            AND lag(state) OVER in_order IS NOT DISTINCT FROM state AS continues,
        coalesce(lead(load_no) OVER in_order = load_no + 1, false) AS in_next_load
    FROM states
    WINDOW in_order AS (PARTITION BY source_file, sample ORDER BY load_no)
),
numbered AS (
    SELECT *,
        count(*) FILTER (NOT continues) OVER (PARTITION BY source_file, sample ORDER BY load_no)
            AS version_no
    FROM steps
)
SELECT source_file, sample, version_no, min(processed_at) AS valid_from,
    last(next_load ORDER BY load_no) AS valid_to, count(*) AS loads,
    CASE
        WHEN valid_to IS NULL THEN NULL
        WHEN last(in_next_load ORDER BY load_no) THEN 'changed'
        ELSE 'removed'
    END AS ended_by
FROM numbered
GROUP BY source_file, sample, version_no
