-- Running days of every trip that has a path: count, first and last day.
WITH calls AS (SELECT trip_id, stop_id FROM gtfs_stop_times
               WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL),
     stops AS (SELECT stop_id FROM gtfs_stops WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL),
     trips AS (SELECT DISTINCT ON (trip_id) trip_id, service_id FROM gtfs_trips WHERE trip_id IS NOT NULL),
     gold AS (SELECT t.trip_id, t.service_id FROM trips t
              WHERE t.trip_id IN (SELECT c.trip_id FROM calls c JOIN stops s USING (stop_id))),
     runs AS (SELECT DISTINCT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS d FROM gtfs_calendar_dates
              WHERE service_id IS NOT NULL AND date IS NOT NULL AND CAST(trim(exception_type) AS INTEGER) = 1),
     per AS (SELECT service_id, count(*) AS nb_days, min(d) AS first_date, max(d) AS last_date FROM runs GROUP BY service_id)
SELECT g.trip_id, g.service_id, COALESCE(per.nb_days, 0) AS nb_days, per.first_date, per.last_date
FROM gold g LEFT JOIN per ON g.service_id = per.service_id
