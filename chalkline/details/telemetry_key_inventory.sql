SELECT key_name, count(*) AS object_count, count(DISTINCT entity_id) AS entity_count,
    count(DISTINCT item ->> key_name) AS distinct_values,
    (SELECT count(*) FROM telemetry) - count(*) AS missing_count
FROM (SELECT *, unnest(json_keys(item)) AS key_name FROM telemetry)
GROUP BY key_name
