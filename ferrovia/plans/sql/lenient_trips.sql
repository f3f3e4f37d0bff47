-- One row per trip, direction default 0.
SELECT trip_id, route_id, service_id, COALESCE(CASE WHEN regexp_full_match(replace(trim(direction_id), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(CAST(replace(trim(direction_id), ',', '.') AS DOUBLE)) AS INTEGER) END, 0) AS direction_id, block_id
FROM gtfs_trips WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY route_id NULLS LAST, service_id NULLS LAST,
        direction_id NULLS LAST, block_id NULLS LAST) = 1
