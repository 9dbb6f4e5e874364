SELECT event_id, bucket, name, event_time, delivered_at AS first_delivered_at,
    count(*) OVER (PARTITION BY event_id) AS deliveries,
    epoch_us(delivered_at) - epoch_us(event_time) > 10 * 60e6 AS late
FROM (SELECT DISTINCT * FROM arrival_events)
QUALIFY delivered_at = min(delivered_at) OVER (PARTITION BY event_id)
