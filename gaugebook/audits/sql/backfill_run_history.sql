SELECT run_id, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    count(*) FILTER (kind = 'processed') AS processed_files,
    count(*) FILTER (kind = 'failed') AS failed_files,
    coalesce(sum(rows_inserted) FILTER (kind = 'processed'), 0)::BIGINT AS inserted_rows,
    bool_or(kind = 'finished') AS finished
FROM (SELECT DISTINCT * FROM ingest_log)
WHERE entry_point = 'backfill'
GROUP BY ALL
