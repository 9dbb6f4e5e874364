SELECT regexp_extract(name, '^inbox/([^/]*)/', 1) AS folder,
    to_timestamp(floor(epoch_ms(event_time) / 3600000) * 3600) AS window_start,
    count(*) AS deliveries, count(DISTINCT event_id) AS notices, count(DISTINCT name) AS files
FROM arrival_events
WHERE bucket <> '' AND starts_with(name, 'inbox/') AND ends_with(lower(name), '.csv')
GROUP BY ALL
