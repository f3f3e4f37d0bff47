-- Calls with trimmed ids and times, integers default 0, repeats kept.
SELECT trim(trip_id) AS trip_id, trim(arrival_time) AS arrival_time, trim(departure_time) AS departure_time,
       trim(stop_id) AS stop_id,
       COALESCE(CASE WHEN regexp_full_match(replace(trim(stop_sequence), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(trunc(CAST(replace(trim(stop_sequence), ',', '.') AS DOUBLE)) AS INTEGER) END, 0) AS stop_sequence,
       COALESCE(CASE WHEN regexp_full_match(replace(trim(pickup_type), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(trunc(CAST(replace(trim(pickup_type), ',', '.') AS DOUBLE)) AS INTEGER) END, 0) AS pickup_type,
       COALESCE(CASE WHEN regexp_full_match(replace(trim(drop_off_type), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(trunc(CAST(replace(trim(drop_off_type), ',', '.') AS DOUBLE)) AS INTEGER) END, 0) AS drop_off_type
FROM gtfs_stop_times
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
