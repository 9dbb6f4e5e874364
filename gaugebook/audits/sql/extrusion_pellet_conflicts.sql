WITH pairs AS (
    SELECT
        upper(regexp_replace(extrusion_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS film,
        upper(regexp_replace(pellet_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS pellet,
        count(*) AS specimens
    FROM specimen_results
    WHERE film <> '' AND pellet <> ''
    GROUP BY ALL
)
SELECT film AS extrusion_id, pellet AS pellet_id, specimens,
    specimens / sum(specimens) OVER (PARTITION BY film) AS share,
    first_value(pellet) OVER (PARTITION BY film ORDER BY specimens DESC, pellet) AS main_pellet_id
FROM pairs
QUALIFY count(*) OVER (PARTITION BY film) > 1
