SELECT source_file, kind AS status, moved_to, rows_inserted, logged_at AS last_logged_at,
    count(*) OVER (PARTITION BY source_file) AS attempts,
    count(*) FILTER (kind = 'failed') OVER (PARTITION BY source_file) AS failures
FROM (SELECT DISTINCT * FROM ingest_log)
WHERE kind IN ('processed', 'failed') AND source_file IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY logged_at DESC, log_id DESC) = 1
