-- Rows loaded per timetable member, with its number of declared columns.
SELECT 'calendar_dates' AS member, (SELECT count(*) FROM gtfs_calendar_dates) AS rows, 3 AS declared_columns
UNION ALL SELECT 'routes', (SELECT count(*) FROM gtfs_routes), 9
UNION ALL SELECT 'stops', (SELECT count(*) FROM gtfs_stops), 9
UNION ALL SELECT 'stop_times', (SELECT count(*) FROM gtfs_stop_times), 9
UNION ALL SELECT 'trips', (SELECT count(*) FROM gtfs_trips), 7
