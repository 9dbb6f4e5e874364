WITH pulls AS (
    SELECT timestamp_start, extrusion_id,
        upper(regexp_replace(user_initials, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS initials
    FROM specimen_results
    WHERE initials <> '' AND timestamp_start IS NOT NULL
),
pauses AS (
    SELECT *,
        epoch_us(timestamp_start) - epoch_us(
            lag(timestamp_start) OVER (PARTITION BY initials ORDER BY timestamp_start)
        ) AS pause
    FROM pulls
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > 30 * 60e6) OVER (PARTITION BY initials ORDER BY timestamp_start)
            AS session_no
    FROM pauses
)
SELECT initials, min(timestamp_start) AS session_start, max(timestamp_start) AS session_end,
    count(DISTINCT timestamp_start) AS pulls, count(DISTINCT nullif(extrusion_id, '')) AS extrusions
FROM numbered
GROUP BY initials, session_no
