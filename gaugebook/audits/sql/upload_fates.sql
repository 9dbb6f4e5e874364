WITH uploads AS (
    SELECT bucket, name, event_time, count(*) AS deliveries
    FROM arrival_events
    WHERE bucket = 'lab' AND starts_with(name, 'inbox/') AND ends_with(lower(name), '.csv')
    GROUP BY ALL
), sightings AS (
    SELECT name, 'waiting' AS fate,
        updated_at - INTERVAL 1 SECOND AS earliest, updated_at + INTERVAL 1 SECOND AS latest
    FROM bucket_objects
    UNION ALL
    SELECT source_file, kind, NULL, logged_at FROM ingest_log WHERE kind IN ('processed', 'failed')
), seen AS (
    SELECT s.name, fate, earliest, latest, max(event_time) AS announced_at
    FROM sightings s
    LEFT JOIN uploads u
        ON u.name = s.name AND event_time BETWEEN coalesce(earliest, event_time) AND latest
    GROUP BY ALL
)
SELECT bucket, name, event_time, deliveries,
    CASE
        WHEN bool_or(announced_at = event_time AND seen.fate = 'processed') THEN 'processed'
        WHEN bool_or(announced_at = event_time AND seen.fate = 'failed') THEN 'failed'
        WHEN bool_or(announced_at = event_time) THEN 'waiting'
        WHEN bool_or(coalesce(announced_at, earliest) > event_time) THEN 'superseded'
        ELSE 'vanished'
    END AS fate
FROM uploads
LEFT JOIN seen USING (name)
GROUP BY bucket, name, event_time, deliveries
