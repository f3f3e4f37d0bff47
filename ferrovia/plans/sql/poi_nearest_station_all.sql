-- For every clean POI, the nearest station by WGS84 distance (brute force over all stations).
WITH docs AS (
  SELECT source_file, content FROM poi_documents
  WHERE json_valid(content) AND ltrim(content) LIKE '{%'),
flat AS (
  SELECT
    json_extract_string(content, '$."@id"') AS id,
    json_extract_string(content, '$."dc:identifier"') AS identifier,
    CASE json_type(content, '$."@type"')
      WHEN 'ARRAY' THEN array_to_string(from_json(json_extract(content, '$."@type"'), '["VARCHAR"]'), '; ')
      WHEN 'NULL' THEN ''
      ELSE COALESCE(json_extract_string(content, '$."@type"'), '') END AS type,
    CASE WHEN json_type(content, '$."rdfs:comment".fr') = 'ARRAY' THEN json_extract_string(content, '$."rdfs:comment".fr[0]')
         ELSE json_extract_string(content, '$."rdfs:comment".fr') END AS comment_fr,
    CASE WHEN json_type(content, '$."rdfs:label".fr') = 'ARRAY' THEN json_extract_string(content, '$."rdfs:label".fr[0]')
         ELSE json_extract_string(content, '$."rdfs:label".fr') END AS label_fr,
    CASE WHEN json_extract(content, '$.hasContact[0]') IS NULL THEN NULL
         WHEN json_type(content, '$.hasContact[0]."schema:email"') = 'ARRAY'
           THEN array_to_string(from_json(json_extract(content, '$.hasContact[0]."schema:email"'), '["VARCHAR"]'), '; ')
         ELSE COALESCE(json_extract_string(content, '$.hasContact[0]."schema:email"'), '') END AS contact_email,
    CASE WHEN json_extract(content, '$.hasContact[0]') IS NULL THEN NULL
         WHEN json_type(content, '$.hasContact[0]."schema:telephone"') = 'ARRAY'
           THEN array_to_string(from_json(json_extract(content, '$.hasContact[0]."schema:telephone"'), '["VARCHAR"]'), '; ')
         ELSE COALESCE(json_extract_string(content, '$.hasContact[0]."schema:telephone"'), '') END AS contact_telephone,
    json_extract_string(content, '$.isLocatedAt[0]."schema:address"[0]."schema:addressLocality"') AS address_locality,
    json_extract_string(content, '$.isLocatedAt[0]."schema:address"[0]."schema:postalCode"') AS address_postalcode,
    CASE WHEN json_type(content, '$.isLocatedAt[0]."schema:address"[0]."schema:streetAddress"') = 'ARRAY'
           THEN nullif(array_to_string(from_json(json_extract(content, '$.isLocatedAt[0]."schema:address"[0]."schema:streetAddress"'), '["VARCHAR"]'), '; '), '')
         ELSE json_extract_string(content, '$.isLocatedAt[0]."schema:address"[0]."schema:streetAddress"') END AS address_streetaddress,
    CASE WHEN json_type(content, '$.isLocatedAt[0]."schema:address"[0].hasAddressCity.isPartOfDepartment."rdfs:label".fr') = 'ARRAY'
           THEN json_extract_string(content, '$.isLocatedAt[0]."schema:address"[0].hasAddressCity.isPartOfDepartment."rdfs:label".fr[0]')
         ELSE json_extract_string(content, '$.isLocatedAt[0]."schema:address"[0].hasAddressCity.isPartOfDepartment."rdfs:label".fr') END AS department_fr,
    CASE WHEN json_type(content, '$.isLocatedAt[0]."schema:address"[0].hasAddressCity.isPartOfDepartment.isPartOfRegion."rdfs:label".fr') = 'ARRAY'
           THEN json_extract_string(content, '$.isLocatedAt[0]."schema:address"[0].hasAddressCity.isPartOfDepartment.isPartOfRegion."rdfs:label".fr[0]')
         ELSE json_extract_string(content, '$.isLocatedAt[0]."schema:address"[0].hasAddressCity.isPartOfDepartment.isPartOfRegion."rdfs:label".fr') END AS region_fr,
    json_extract_string(content, '$.isLocatedAt[0]."schema:geo"."schema:latitude"') AS latitude,
    json_extract_string(content, '$.isLocatedAt[0]."schema:geo"."schema:longitude"') AS longitude,
    json_extract_string(content, '$.lastUpdate') AS lastupdate,
    json_extract_string(content, '$.lastUpdateDatatourisme') AS lastupdatedatatourisme,
    source_file
  FROM docs),
typed AS (
  SELECT id AS poi_id, trim(label_fr) AS nom_fr, comment_fr AS description_fr, contact_email AS email,
         contact_telephone AS telephone, trim(address_locality) AS commune, address_postalcode AS code_postal,
         trim(address_streetaddress) AS adresse, trim(department_fr) AS departement, trim(region_fr) AS region,
         CASE WHEN regexp_full_match(replace(trim(latitude), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(latitude), ',', '.') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(replace(trim(longitude), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(longitude), ',', '.') AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(trim(lastupdate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(lastupdate), '%Y-%m-%d') AS TIMESTAMP) WHEN regexp_matches(trim(lastupdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN TRY_CAST(regexp_replace(trim(lastupdate), 'Z$', '') AS TIMESTAMP) END AS date_maj,
         CASE WHEN regexp_full_match(trim(lastupdatedatatourisme), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(lastupdatedatatourisme), '%Y-%m-%d') AS TIMESTAMP) WHEN regexp_matches(trim(lastupdatedatatourisme), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN TRY_CAST(regexp_replace(trim(lastupdatedatatourisme), 'Z$', '') AS TIMESTAMP) END AS date_maj_datatourisme,
         type, source_file
  FROM flat),
silver AS (
  SELECT * FROM typed WHERE latitude BETWEEN 41 AND 52 AND longitude BETWEEN -5.5 AND 10
  QUALIFY row_number() OVER (PARTITION BY poi_id ORDER BY date_maj DESC NULLS LAST, source_file ASC NULLS LAST) = 1),
st AS (SELECT stop_id, stop_name, CAST(trim(stop_lat) AS DOUBLE) AS lat, CAST(trim(stop_lon) AS DOUBLE) AS lon
       FROM gtfs_stops WHERE stop_id IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL
         AND CAST(trim(location_type) AS INTEGER) = 1),
pairs AS (SELECT s.poi_id, t.stop_id, t.stop_name, s.latitude AS lat1, s.longitude AS lon1, t.lat AS lat2, t.lon AS lon2
          FROM silver s, st t),
     v1 AS (SELECT poi_id, stop_id, stop_name, radians(lon2 - lon1) AS big_l,
                   sin(atan((1 - (1.0 / 298.257223563)) * tan(radians(lat1)))) AS su1, cos(atan((1 - (1.0 / 298.257223563)) * tan(radians(lat1)))) AS cu1,
                   sin(atan((1 - (1.0 / 298.257223563)) * tan(radians(lat2)))) AS su2, cos(atan((1 - (1.0 / 298.257223563)) * tan(radians(lat2)))) AS cu2
            FROM pairs),
     v2 AS (SELECT *, list_reduce(range(30), lambda acc, i: big_l + (1 - ((1.0 / 298.257223563) / 16 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) * (4 + (1.0 / 298.257223563) * (4 - 3 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)))))) * (1.0 / 298.257223563) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (atan2(sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)), (su1 * su2 + cu1 * cu2 * cos(acc))) + ((1.0 / 298.257223563) / 16 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) * (4 + (1.0 / 298.257223563) * (4 - 3 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END))))) * sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) * (((su1 * su2 + cu1 * cu2 * cos(acc)) - CASE WHEN (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) <> 0 THEN 2.0 * su1 * su2 / (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) ELSE 0.0 END) + ((1.0 / 298.257223563) / 16 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) * (4 + (1.0 / 298.257223563) * (4 - 3 * (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END))))) * (su1 * su2 + cu1 * cu2 * cos(acc)) * (-1 + 2 * ((su1 * su2 + cu1 * cu2 * cos(acc)) - CASE WHEN (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) <> 0 THEN 2.0 * su1 * su2 / (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) ELSE 0.0 END) * ((su1 * su2 + cu1 * cu2 * cos(acc)) - CASE WHEN (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) <> 0 THEN 2.0 * su1 * su2 / (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) ELSE 0.0 END)))), big_l) AS lam FROM v1),
     v3 AS (SELECT poi_id, stop_id, stop_name, sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) AS ss, (su1 * su2 + cu1 * cu2 * cos(acc)) AS cs, atan2(sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)), (su1 * su2 + cu1 * cu2 * cos(acc))) AS sig, (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) AS csa, ((su1 * su2 + cu1 * cu2 * cos(acc)) - CASE WHEN (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) <> 0 THEN 2.0 * su1 * su2 / (1.0 - (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END) * (CASE WHEN sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) <> 0 THEN cu1 * cu2 * sin(acc) / sqrt(power(cu2 * sin(acc), 2) + power(cu1 * su2 - su1 * cu2 * cos(acc), 2)) ELSE 0.0 END)) ELSE 0.0 END) AS c2m
            FROM (SELECT *, lam AS acc FROM v2)),
     v4 AS (SELECT poi_id, stop_id, stop_name, ss, cs, sig, c2m, csa * (6378137.0 * 6378137.0 - (6378137.0 * (1 - 1.0 / 298.257223563)) * (6378137.0 * (1 - 1.0 / 298.257223563))) / ((6378137.0 * (1 - 1.0 / 298.257223563)) * (6378137.0 * (1 - 1.0 / 298.257223563))) AS usq FROM v3),
     v5 AS (SELECT poi_id, stop_id, stop_name, ss, cs, sig, c2m,
                   1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS aa,
                   usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS bb FROM v4),
     dist AS (SELECT poi_id, stop_id, stop_name, (CASE WHEN ss = 0 THEN 0.0 ELSE (6378137.0 * (1 - 1.0 / 298.257223563)) * aa * (sig - bb * ss * (c2m + bb / 4 * (cs * (-1 + 2 * c2m * c2m)
                        - bb / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))) END) AS m
              FROM v5)
SELECT s.poi_id, s.nom_fr, d.stop_id, d.stop_name, d.m AS distance_m
FROM silver s JOIN (SELECT poi_id, arg_min(stop_id, (m, stop_name, stop_id)) AS stop_id,
                           arg_min(stop_name, (m, stop_name, stop_id)) AS stop_name, min(m) AS m
                    FROM dist GROUP BY poi_id) d USING (poi_id)
