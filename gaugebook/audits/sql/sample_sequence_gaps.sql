WITH neighbours AS (
    SELECT *, lead(sample) OVER (PARTITION BY source_file, processed_at ORDER BY sample) AS next
    FROM (
        SELECT DISTINCT source_file, processed_at, sample::HUGEINT AS sample FROM specimen_results
    )
)
SELECT source_file, processed_at, (sample + 1)::BIGINT AS gap_from, (next - 1)::BIGINT AS gap_to
FROM neighbours
WHERE next - sample > 1
