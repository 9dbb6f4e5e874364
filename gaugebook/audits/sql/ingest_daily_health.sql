WITH days AS (
    SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_date, entry_point,
        count(*) FILTER (kind = 'processed') AS processed,
        count(*) FILTER (kind = 'failed') AS failed,
        count(*) FILTER (kind = 'skipped') AS skipped,
        count(*) FILTER (kind = 'failed' AND moved_to IS NULL) AS unmoved,
        coalesce(sum(rows_inserted) FILTER (kind = 'processed'), 0)::BIGINT AS inserted_rows
    FROM (SELECT DISTINCT * FROM ingest_log)
    WHERE kind IN ('processed', 'failed', 'skipped')
    GROUP BY ALL
)
SELECT *, failed / nullif(processed + failed, 0) AS failure_rate,
    sum(failed) OVER week / nullif(sum(processed + failed) OVER week, 0) AS failure_rate_7d
FROM days
WINDOW week AS (
    PARTITION BY entry_point ORDER BY log_date
    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
)
