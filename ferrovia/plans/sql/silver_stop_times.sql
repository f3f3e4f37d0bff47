-- Typed calls: every row with trip, stop and sequence; times stay text.
SELECT trip_id, stop_id, CAST(trim(stop_sequence) AS INTEGER) AS stop_sequence,
       arrival_time, departure_time,
       CAST(trim(pickup_type) AS INTEGER) AS pickup_type,
       CAST(trim(drop_off_type) AS INTEGER) AS drop_off_type
FROM gtfs_stop_times
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
