-- Every trip with a path, mode and label, and its length on the WGS84 ellipsoid (Vincenty).
WITH calls AS (SELECT trip_id, stop_id, CAST(trim(stop_sequence) AS INTEGER) AS seq FROM gtfs_stop_times
               WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL),
     stops AS (SELECT stop_id, CAST(trim(stop_lat) AS DOUBLE) AS lat, CAST(trim(stop_lon) AS DOUBLE) AS lon FROM gtfs_stops
               WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL),
     trips AS (SELECT DISTINCT ON (trip_id) trip_id, route_id, service_id, trip_headsign,
                      CAST(trim(direction_id) AS INTEGER) AS direction_id FROM gtfs_trips WHERE trip_id IS NOT NULL),
     cc AS (SELECT c.trip_id, c.seq, s.lat, s.lon FROM calls c JOIN stops s USING (stop_id)
            WHERE c.trip_id IN (SELECT trip_id FROM trips)),
     legs AS (SELECT trip_id, lat AS lat2, lon AS lon2,
                     lag(lat) OVER (PARTITION BY trip_id ORDER BY seq, lon, lat) AS lat1,
                     lag(lon) OVER (PARTITION BY trip_id ORDER BY seq, lon, lat) AS lon1 FROM cc),
     v1 AS (SELECT trip_id, radians(lon2 - lon1) AS big_l,
                   sin(atan((1 - (1.0 / 298.257223563)) * tan(radians(lat1)))) AS su1, cos(atan((1 - (1.0 / 298.257223563)) * tan(radians(lat1)))) AS cu1,
                   sin(atan((1 - (1.0 / 298.257223563)) * tan(radians(lat2)))) AS su2, cos(atan((1 - (1.0 / 298.257223563)) * tan(radians(lat2)))) AS cu2
            FROM legs WHERE lat1 IS NOT NULL),
     v2 AS (SELECT *, list_reduce(range(30), lambda acc, i: big_l + (1 - ((1.0 / 298.257223563) / 16 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) * (4 + (1.0 / 298.257223563) * (4 - 3 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)))))) * (1.0 / 298.257223563) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (atan2(sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)), (su1 * su2 + cu1 * cu2 * cos(acc))) + ((1.0 / 298.257223563) / 16 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) * (4 + (1.0 / 298.257223563) * (4 - 3 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END))))) * sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) * (((su1 * su2 + cu1 * cu2 * cos(acc)) - CASE WHEN (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) <> 0 THEN 2.0 * su1 * su2 / (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) ELSE 0.0 END) + ((1.0 / 298.257223563) / 16 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) * (4 + (1.0 / 298.257223563) * (4 - 3 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END))))) * (su1 * su2 + cu1 * cu2 * cos(acc)) * (-1 + 2 * ((su1 * su2 + cu1 * cu2 * cos(acc)) - CASE WHEN (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) <> 0 THEN 2.0 * su1 * su2 / (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) ELSE 0.0 END) * ((su1 * su2 + cu1 * cu2 * cos(acc)) - CASE WHEN (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) <> 0 THEN 2.0 * su1 * su2 / (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) ELSE 0.0 END)))), big_l) AS lam FROM v1),
     v3 AS (SELECT trip_id, sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) AS ss, (su1 * su2 + cu1 * cu2 * cos(acc)) AS cs, atan2(sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)), (su1 * su2 + cu1 * cu2 * cos(acc))) AS sig, (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) AS csa, ((su1 * su2 + cu1 * cu2 * cos(acc)) - CASE WHEN (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) <> 0 THEN 2.0 * su1 * su2 / (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) ELSE 0.0 END) AS c2m
            FROM (SELECT *, lam AS acc FROM v2)),
     v4 AS (SELECT trip_id, ss, cs, sig, c2m, csa * (6378137.0 * 6378137.0 - (6378137.0 * (1 - 1.0 / 298.257223563)) * (6378137.0 * (1 - 1.0 / 298.257223563))) / ((6378137.0 * (1 - 1.0 / 298.257223563)) * (6378137.0 * (1 - 1.0 / 298.257223563))) AS usq FROM v3),
     v5 AS (SELECT trip_id, ss, cs, sig, c2m,
                   1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS aa,
                   usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS bb FROM v4),
     dist AS (SELECT trip_id, sum(CASE WHEN ss = 0 THEN 0.0 ELSE (6378137.0 * (1 - 1.0 / 298.257223563)) * aa * (sig - bb * ss * (c2m + bb / 4 * (cs * (-1 + 2 * c2m * c2m)
                        - bb / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))) END) AS m
              FROM v5 GROUP BY trip_id),
     paths AS (SELECT trip_id, list({'lon': lon, 'lat': lat} ORDER BY seq, lon, lat) AS geom FROM cc GROUP BY trip_id),
     parsed AS (SELECT trip_id, CASE WHEN regexp_matches(trip_id, '_([A-Za-z]):([A-Za-z]+):') THEN regexp_extract(trip_id, '_([A-Za-z]):([A-Za-z]+):', 1) END AS prefix,
                       CASE WHEN regexp_matches(trip_id, '_([A-Za-z]):([A-Za-z]+):') THEN regexp_extract(trip_id, '_([A-Za-z]):([A-Za-z]+):', 2) END AS code
                FROM paths),
     firsts AS (SELECT trip_id, arg_min(stop_id, seq) AS first_platform FROM calls WHERE starts_with(stop_id, 'StopPoint:') GROUP BY trip_id),
     brands AS (SELECT trip_id, CASE WHEN regexp_full_match(first_platform, 'StopPoint:OCE(.*)-[0-9]+')
                                     THEN regexp_extract(first_platform, '^StopPoint:OCE(.*)-[0-9]+$', 1) END AS brand FROM firsts),
     dim AS (SELECT p.prefix, p.code, max(b.brand) AS full_name FROM parsed p LEFT JOIN brands b USING (trip_id)
             WHERE p.prefix IS NOT NULL GROUP BY p.prefix, p.code)
SELECT t.trip_id, t.route_id, t.service_id, t.trip_headsign, t.direction_id, pa.prefix, pa.code,
       CASE WHEN pa.prefix IS NULL THEN 'ter' WHEN pa.prefix = 'R' THEN 'autocar' WHEN pa.code IN ('OUI','OGO','LYR') THEN 'tgv'
            WHEN pa.code IN ('IC','ICN','ICE') THEN 'intercites' ELSE 'ter' END AS train_mode,
       COALESCE(d.full_name, pa.prefix || ':' || pa.code, 'inconnu') AS mode_label,
       COALESCE(dist.m, 0.0) / 1000.0 AS full_trip_km, p.geom
FROM trips t JOIN paths p USING (trip_id) JOIN parsed pa USING (trip_id)
     LEFT JOIN dim d ON pa.prefix = d.prefix AND pa.code = d.code LEFT JOIN dist USING (trip_id)
