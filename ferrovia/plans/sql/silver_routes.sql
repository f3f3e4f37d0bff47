-- Typed routes: rows with a route id, route_type cast strictly.
SELECT route_id, agency_id, route_short_name, route_long_name, route_desc,
       CAST(trim(route_type) AS INTEGER) AS route_type
FROM gtfs_routes
WHERE route_id IS NOT NULL
