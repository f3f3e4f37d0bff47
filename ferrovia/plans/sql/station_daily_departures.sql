-- Departures per station and running day.
WITH calls AS (SELECT DISTINCT ON (trip_id, seq) trip_id, seq, stop_id, departure_time FROM (
                 SELECT trip_id, CAST(trim(stop_sequence) AS INTEGER) AS seq, stop_id, departure_time
                 FROM gtfs_stop_times
                 WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
                   AND stop_id IN (SELECT stop_id FROM gtfs_stops
                                   WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL))),
     last AS (SELECT trip_id, max(seq) AS last_seq FROM calls GROUP BY trip_id),
     trips AS (SELECT DISTINCT ON (trip_id) trip_id, service_id FROM gtfs_trips WHERE trip_id IS NOT NULL),
     deps AS (SELECT CASE WHEN regexp_matches(c.stop_id, '[0-9]{8}') THEN regexp_extract(c.stop_id, '([0-9]{8})', 1) END AS uic,
                     c.trip_id, t.service_id
              FROM calls c JOIN last l USING (trip_id) JOIN trips t USING (trip_id)
              WHERE c.departure_time IS NOT NULL AND c.seq < l.last_seq),
     runs AS (SELECT DISTINCT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS d FROM gtfs_calendar_dates
              WHERE service_id IS NOT NULL AND date IS NOT NULL AND CAST(trim(exception_type) AS INTEGER) = 1)
SELECT deps.uic, runs.d AS date, count(*) AS nb_departures, count(DISTINCT deps.trip_id) AS nb_trips
FROM deps JOIN runs ON deps.service_id = runs.service_id
GROUP BY deps.uic, runs.d
