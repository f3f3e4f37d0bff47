-- One row per route, type default 2 (rail), readable type label.
WITH r AS (
  SELECT route_id, agency_id, route_short_name, route_long_name,
         COALESCE(CASE WHEN regexp_full_match(replace(trim(route_type), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(CAST(replace(trim(route_type), ',', '.') AS DOUBLE)) AS INTEGER) END, 2) AS route_type, route_color, route_text_color
  FROM gtfs_routes WHERE route_id IS NOT NULL)
SELECT route_id, agency_id, route_short_name, route_long_name, route_type,
       CASE route_type WHEN 0 THEN 'Tramway' WHEN 1 THEN 'Metro' WHEN 2 THEN 'Ferroviaire' WHEN 3 THEN 'Bus'
                       WHEN 4 THEN 'Ferry' ELSE 'Autre' END AS route_type_label, route_color, route_text_color
FROM r
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY agency_id NULLS LAST, route_short_name NULLS LAST,
        route_long_name NULLS LAST, route_type NULLS LAST, route_color NULLS LAST, route_text_color NULLS LAST) = 1
