WITH calls AS (
    SELECT run_id, source_file, logged_at AS received_at
    FROM ingest_log
    WHERE entry_point = 'event' AND kind = 'received'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, log_id) = 1
),
endings AS (
    SELECT run_id, kind, epoch_us(logged_at) - epoch_us(received_at) AS micros
    FROM ingest_log JOIN calls USING (run_id)
    WHERE entry_point = 'event' AND kind IN ('processed', 'failed', 'skipped')
        AND micros BETWEEN 0 AND 10 * 60e6
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, log_id) = 1
)
SELECT run_id, source_file, received_at, coalesce(kind, 'timed_out') AS outcome,
    micros // 1000 AS duration_ms
FROM calls LEFT JOIN endings USING (run_id)
