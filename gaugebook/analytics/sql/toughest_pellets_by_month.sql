WITH medians AS (
    SELECT strftime(timestamp_start, '%Y-%m') AS test_month, pellet_id, count(*) AS n,
        list_sort(list(toughness_mpa))[(count(*) + 1) // 2] AS median_toughness
    FROM specimen_results
    WHERE pellet_id <> '' AND timestamp_start IS NOT NULL AND isfinite(toughness_mpa)
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT test_month,
    row_number() OVER (PARTITION BY test_month ORDER BY median_toughness DESC, pellet_id) AS place,
    pellet_id, n, median_toughness
FROM medians
QUALIFY place <= 10
