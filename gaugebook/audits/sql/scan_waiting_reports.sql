SELECT name AS source_file, string_split(name, '/')[-1] AS base_name, updated_at,
    octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM bucket_objects
WHERE starts_with(name, 'inbox/') AND ends_with(lower(name), '.csv')
