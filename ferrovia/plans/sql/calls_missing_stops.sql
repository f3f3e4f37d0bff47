-- Call stop ids absent from the typed stops table, with call and trip counts.
WITH calls AS (SELECT trip_id, stop_id FROM gtfs_stop_times
               WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL),
     stops AS (SELECT stop_id FROM gtfs_stops
               WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL)
SELECT stop_id, count(*) AS nb_calls, count(DISTINCT trip_id) AS nb_trips
FROM calls WHERE stop_id NOT IN (SELECT stop_id FROM stops)
GROUP BY stop_id
