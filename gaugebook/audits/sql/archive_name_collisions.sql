WITH named AS (
    SELECT source_file, string_split(source_file, '/')[-1] AS base_name,
        first_value(source_file) OVER (
            PARTITION BY base_name ORDER BY processed_at DESC, source_file DESC
        ) AS survivor
    FROM specimen_results
)
SELECT base_name, count(DISTINCT source_file) AS source_files, survivor,
    count(*) FILTER (source_file <> survivor) AS orphaned_rows
FROM named
GROUP BY ALL
HAVING source_files > 1
