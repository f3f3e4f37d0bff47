-- Typed stops: rows with an id and both coordinates, strict casts, point geometry.
SELECT stop_id, stop_name,
       CAST(trim(stop_lat) AS DOUBLE) AS stop_lat,
       CAST(trim(stop_lon) AS DOUBLE) AS stop_lon,
       CAST(trim(location_type) AS INTEGER) AS location_type,
       parent_station,
       struct_pack(lon := CAST(trim(stop_lon) AS DOUBLE), lat := CAST(trim(stop_lat) AS DOUBLE)) AS geom
FROM gtfs_stops
WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL
