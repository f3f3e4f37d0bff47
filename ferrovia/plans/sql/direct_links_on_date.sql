-- Station pairs linked by a direct trip on the first running date.
WITH stops AS (SELECT stop_id FROM gtfs_stops WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL),
     calls AS (SELECT DISTINCT trip_id, CAST(trim(stop_sequence) AS INTEGER) AS seq,
                      CASE WHEN regexp_matches(stop_id, '[0-9]{8}') THEN regexp_extract(stop_id, '([0-9]{8})', 1) END AS uic,
                      departure_time
               FROM gtfs_stop_times
               WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
                 AND stop_id IN (SELECT stop_id FROM stops)),
     runs AS (SELECT DISTINCT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS d FROM gtfs_calendar_dates
              WHERE service_id IS NOT NULL AND date IS NOT NULL AND CAST(trim(exception_type) AS INTEGER) = 1),
     day AS (SELECT min(d) AS d FROM runs),
     trips AS (SELECT DISTINCT ON (trip_id) trip_id, service_id FROM gtfs_trips WHERE trip_id IS NOT NULL),
     running AS (SELECT t.trip_id FROM trips t
                 WHERE t.service_id IN (SELECT service_id FROM runs WHERE d = (SELECT d FROM day))
                   AND t.trip_id IN (SELECT trip_id FROM calls))
SELECT a.uic AS from_uic, b.uic AS to_uic, count(DISTINCT a.trip_id) AS nb_trips, min(a.departure_time) AS first_departure
FROM calls a JOIN calls b ON a.trip_id = b.trip_id AND a.seq < b.seq AND a.uic <> b.uic
WHERE a.trip_id IN (SELECT trip_id FROM running)
GROUP BY a.uic, b.uic
