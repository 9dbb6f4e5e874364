SELECT *
FROM arrival_events
WHERE bucket <> '' AND starts_with(name, 'inbox/') AND ends_with(lower(name), '.csv')
