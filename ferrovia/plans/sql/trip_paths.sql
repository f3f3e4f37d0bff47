-- One path per trip through its known stops in call order.
WITH calls AS (SELECT trip_id, stop_id, CAST(trim(stop_sequence) AS INTEGER) AS seq FROM gtfs_stop_times
               WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL),
     stops AS (SELECT stop_id, CAST(trim(stop_lat) AS DOUBLE) AS lat, CAST(trim(stop_lon) AS DOUBLE) AS lon FROM gtfs_stops
               WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL),
     trips AS (SELECT DISTINCT ON (trip_id) trip_id, route_id, service_id, trip_headsign,
                      CAST(trim(direction_id) AS INTEGER) AS direction_id FROM gtfs_trips WHERE trip_id IS NOT NULL),
     pts AS (SELECT c.trip_id, list({'lon': s.lon, 'lat': s.lat} ORDER BY c.seq, s.lon, s.lat) AS geom
             FROM calls c JOIN stops s USING (stop_id) WHERE c.trip_id IN (SELECT trip_id FROM trips)
             GROUP BY c.trip_id)
SELECT t.trip_id, t.route_id, t.service_id, t.trip_headsign, t.direction_id, p.geom
FROM trips t JOIN pts p USING (trip_id)
