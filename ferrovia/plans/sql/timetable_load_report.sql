-- Rows read and kept by each typed timetable load.
SELECT 'stops' AS load_name, (SELECT count(*) FROM gtfs_stops) AS rows_read,
       (SELECT count(*) FROM gtfs_stops WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL) AS rows_kept,
       (SELECT count(*) FROM gtfs_stops) - (SELECT count(*) FROM gtfs_stops WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL) AS rows_rejected
UNION ALL
SELECT 'routes', (SELECT count(*) FROM gtfs_routes), (SELECT count(*) FROM gtfs_routes WHERE route_id IS NOT NULL),
       (SELECT count(*) FROM gtfs_routes) - (SELECT count(*) FROM gtfs_routes WHERE route_id IS NOT NULL)
UNION ALL
SELECT 'stop_times', (SELECT count(*) FROM gtfs_stop_times),
       (SELECT count(*) FROM gtfs_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL),
       (SELECT count(*) FROM gtfs_stop_times) - (SELECT count(*) FROM gtfs_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL)
UNION ALL
SELECT 'calendar_dates', (SELECT count(*) FROM gtfs_calendar_dates),
       (SELECT count(*) FROM gtfs_calendar_dates WHERE service_id IS NOT NULL AND date IS NOT NULL AND exception_type IS NOT NULL),
       (SELECT count(*) FROM gtfs_calendar_dates) - (SELECT count(*) FROM gtfs_calendar_dates WHERE service_id IS NOT NULL AND date IS NOT NULL AND exception_type IS NOT NULL)
