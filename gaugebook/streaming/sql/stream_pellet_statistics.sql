SELECT pellet_id, count(*) AS specimens, max(timestamp_start) AS last_test, count(x) AS n,
    avg(x) AS mean, CASE WHEN count(x) > 1 AND min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS sd,
    min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, if(isfinite(max_stress_mpa), max_stress_mpa, NULL) AS x FROM specimen_results)
WHERE pellet_id <> ''
GROUP BY pellet_id
