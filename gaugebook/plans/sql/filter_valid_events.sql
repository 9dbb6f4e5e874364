SELECT *
FROM arrival_events
WHERE bucket <> '' AND name <> ''
