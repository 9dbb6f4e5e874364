WITH pauses AS (
    SELECT regexp_extract(name, '^inbox/([^/]*)/', 1) AS folder, event_id, event_time,
        epoch_us(event_time)
            - epoch_us(lag(event_time) OVER (PARTITION BY folder ORDER BY event_time)) AS pause
    FROM arrival_events
    WHERE bucket <> '' AND starts_with(name, 'inbox/') AND ends_with(lower(name), '.csv')
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > 5 * 60e6) OVER (PARTITION BY folder ORDER BY event_time)
            AS session_no
    FROM pauses
)
SELECT folder, min(event_time) AS burst_start, max(event_time) AS burst_end,
    count(DISTINCT event_id) AS notices
FROM numbered
GROUP BY folder, session_no
HAVING notices >= 3
