WITH logged AS (
    SELECT source_file, count(*) AS loads, sum(rows_inserted)::BIGINT AS row_count
    FROM (SELECT DISTINCT * FROM ingest_log)
    WHERE kind = 'processed' AND source_file IS NOT NULL
    GROUP BY ALL
),
stored AS (
    SELECT source_file, count(DISTINCT processed_at) AS loads, count(*) AS row_count
    FROM specimen_results
    GROUP BY ALL
)
SELECT source_file,
    coalesce(logged.loads, 0) AS logged_loads, coalesce(logged.row_count, 0) AS logged_rows,
    coalesce(stored.loads, 0) AS table_loads, coalesce(stored.row_count, 0) AS table_rows
FROM logged FULL JOIN stored USING (source_file)
WHERE logged_loads <> table_loads OR logged_rows <> table_rows
