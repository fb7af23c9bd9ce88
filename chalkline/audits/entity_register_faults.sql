WITH levels (kind, depth) AS (
    VALUES ('state', 1), ('district', 2), ('block', 3), ('cluster', 4), ('school', 5)),
above AS (
    SELECT entity_id, entity_type, higher.kind,
        coalesce(list_unique([r.entity_id FOR r IN related_entities IF r.entity_type = higher.kind]), 0)
            AS listed
    FROM entities JOIN levels own ON own.kind = entity_type
    JOIN levels higher ON higher.depth < own.depth)
SELECT entity_id, entity_type, if(listed = 0, 'no_' || kind, 'several_' || kind || 's') AS fault
FROM above WHERE listed != 1
UNION ALL
SELECT entity_id, entity_type, 'no_telemetry' FROM entities ANTI JOIN telemetry USING (entity_id)
UNION ALL
SELECT entity_id, entity_type, 'no_location'
FROM (SELECT *, meta_information.gps_location AS gps FROM entities WHERE entity_type = 'school')
WHERE (regexp_full_match(gps, ' *-?[0-9]+(\.[0-9]+)? *, *-?[0-9]+(\.[0-9]+)? *')
    AND abs(TRY_CAST(split_part(gps, ',', 1) AS DOUBLE)) <= 90
    AND abs(TRY_CAST(split_part(gps, ',', 2) AS DOUBLE)) <= 180) IS NOT TRUE
