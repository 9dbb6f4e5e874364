WITH failures AS (
    SELECT *,
        string_split(regexp_replace(coalesce(error_text, ''), '[0-9]+', '#', 'g'), chr(10)) AS lines,
        EXISTS (
            SELECT 1
            FROM ingest_log later
            WHERE later.kind = 'processed' AND later.source_file = failure.source_file
                AND later.logged_at > failure.logged_at
        ) AS resolved
    FROM (SELECT DISTINCT * FROM ingest_log) failure
    WHERE kind = 'failed'
)
SELECT array_to_string(list_filter(lines, lambda line, i: list_position(lines, line) = i), chr(10))
        AS cause,
    count(*) AS failures, count(DISTINCT source_file) AS files,
    count(DISTINCT source_file) FILTER (NOT resolved) AS unresolved_files,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM failures
GROUP BY cause
