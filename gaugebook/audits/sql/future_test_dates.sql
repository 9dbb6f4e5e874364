WITH dated AS (
    SELECT *, make_timestamp(epoch_us(processed_at))::DATE + 1 AS latest,
        try_cast(strftime(timestamp_start, '%Y-%d-%m') AS DATE) AS swapped
    FROM specimen_results
)
SELECT source_file, processed_at, count(*) AS future_tests,
    count(*) FILTER (swapped <= latest) AS swappable, max(timestamp_start) AS last_test
FROM dated
WHERE timestamp_start::DATE > latest
GROUP BY ALL
