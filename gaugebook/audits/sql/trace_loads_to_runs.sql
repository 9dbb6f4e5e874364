WITH loads AS (
    SELECT source_file, processed_at, count(*) AS specimens,
        count(*) FILTER (day(timestamp_start) <= 12 AND day(timestamp_start) != month(timestamp_start))
            AS swappable,
        lead(processed_at) OVER (PARTITION BY source_file ORDER BY processed_at) AS next_load
    FROM specimen_results
    GROUP BY source_file, processed_at
)
SELECT loads.source_file, processed_at, specimens, log_id, run_id, entry_point, kind, moved_to,
    if(entry_point = 'event', 0, swappable) AS doubtful_dates
FROM loads
LEFT JOIN (SELECT * FROM ingest_log WHERE kind IN ('processed', 'failed')) outcome
    ON outcome.source_file = loads.source_file AND logged_at >= processed_at
        AND logged_at < coalesce(next_load, 'infinity')
QUALIFY row_number() OVER (PARTITION BY loads.source_file, processed_at ORDER BY logged_at, log_id) = 1
