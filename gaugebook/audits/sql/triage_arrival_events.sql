SELECT event_id, delivered_at, bucket, name,
    CASE
        WHEN coalesce(bucket, '') = '' OR coalesce(name, '') = '' THEN 'invalid'
        WHEN starts_with(name, 'processed/') OR starts_with(name, 'failed/') THEN 'already_moved'
        WHEN NOT starts_with(name, 'inbox/') THEN 'outside_watch'
        WHEN NOT ends_with(lower(name), '.csv') THEN 'not_csv'
        ELSE 'accepted'
    END AS verdict
FROM arrival_events
