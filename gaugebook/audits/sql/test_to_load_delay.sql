WITH first_loads AS (
    SELECT strftime(make_timestamp(epoch_us(processed_at)), '%Y-%m') AS load_month,
        epoch_us(processed_at) - epoch_us(max(timestamp_start)) AS micros
    FROM specimen_results
    GROUP BY source_file, processed_at
    QUALIFY processed_at = min(processed_at) OVER (PARTITION BY source_file)
),
months AS (
    SELECT load_month, count(*) AS files, count(*) FILTER (micros IS NULL) AS undated,
        count(*) FILTER (micros < 0) AS negative,
        list_sort(list(micros // 1000000) FILTER (micros >= 0)) AS delays
    FROM first_loads
    GROUP BY ALL
)
SELECT load_month, files, undated, negative, delays[(len(delays) + 1) // 2] AS median_seconds,
    delays[(95 * len(delays) + 99) // 100] AS p95_seconds, delays[-1] AS max_seconds
FROM months
