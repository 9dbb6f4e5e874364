SELECT name, first_value(name) OVER (PARTITION BY content ORDER BY updated_at, name) AS original,
    count(*) OVER (PARTITION BY content) AS copies, octet_length(content) AS size_bytes
FROM bucket_objects
WHERE regexp_matches(name, '^(inbox|processed|failed)/') AND ends_with(lower(name), '.csv')
    AND octet_length(content) > 0
QUALIFY copies > 1
