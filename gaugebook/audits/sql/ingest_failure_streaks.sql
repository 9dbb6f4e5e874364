WITH outcomes AS (
    SELECT *, row_number() OVER in_order AS place,
        count(*) FILTER (kind = 'processed') OVER in_order AS successes,
        lead(logged_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT * FROM ingest_log)
    WHERE kind IN ('processed', 'failed')
    WINDOW in_order AS (ORDER BY logged_at, log_id)
)
SELECT first(log_id ORDER BY place) AS first_log_id, min(logged_at) AS started_at,
    max(logged_at) AS ended_at, count(*) AS failures, count(DISTINCT source_file) AS files,
    last(next_at ORDER BY place) AS recovered_at
FROM outcomes
WHERE kind = 'failed'
GROUP BY successes
HAVING count(*) >= 3
