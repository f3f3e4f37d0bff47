-- Station dimension: registry stations with list coordinates, department, commune and GTFS platform.
WITH reg AS (
  SELECT CASE WHEN length(trim(code_uic)) < 8 THEN lpad(trim(code_uic), 8, '0') ELSE trim(code_uic) END AS uic,
         nom_gare, upper(trim(trigramme)) AS trigramme, segment_drg,
         CASE WHEN regexp_full_match(trim(split_part(position_geographique, ',', 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(split_part(position_geographique, ',', 1)) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(split_part(position_geographique, ',', 2)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(split_part(position_geographique, ',', 2)) AS DOUBLE) END AS longitude,
         CAST(id_gare AS BIGINT) AS id_gare
  FROM station_registry),
ps AS (SELECT * FROM reg WHERE latitude BETWEEN 41 AND 52 AND longitude BETWEEN -5.5 AND 10
       QUALIFY row_number() OVER (PARTITION BY uic ORDER BY id_gare NULLS LAST) = 1),
lst0 AS (
  SELECT *, CASE WHEN length(code_uic) < 8 THEN lpad(code_uic, 8, '0') ELSE code_uic END AS uic,
         CASE WHEN regexp_full_match(replace(trim(y_wgs84), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(y_wgs84), ',', '.') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(replace(trim(x_wgs84), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(x_wgs84), ',', '.') AS DOUBLE) END AS lon
  FROM station_listing),
lst AS (SELECT * FROM lst0 WHERE lat BETWEEN 41 AND 52 AND lon BETWEEN -5.5 AND 10
        QUALIFY row_number() OVER (PARTITION BY uic ORDER BY code_ligne NULLS LAST, libelle NULLS LAST,
                x_wgs84 NULLS LAST, y_wgs84 NULLS LAST, commune NULLS LAST, departemen NULLS LAST,
                fret NULLS LAST, voyageurs NULLS LAST) = 1),
stops0 AS (
  SELECT trim(stop_id) AS stop_id,
         CASE WHEN regexp_full_match(replace(trim(stop_lat), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(stop_lat), ',', '.') AS DOUBLE) END AS la,
         CASE WHEN regexp_full_match(replace(trim(stop_lon), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(stop_lon), ',', '.') AS DOUBLE) END AS lo,
         CASE WHEN regexp_matches(parent_station, '[0-9]{8}') THEN regexp_extract(parent_station, '([0-9]{8})', 1) END AS uic_from_parent
  FROM gtfs_stops),
plat AS (SELECT uic_from_parent AS uic, min(stop_id) AS gtfs_stop_id FROM stops0
         WHERE stop_id IS NOT NULL AND la BETWEEN 41 AND 52 AND lo BETWEEN -5.5 AND 10 AND uic_from_parent IS NOT NULL
         GROUP BY uic_from_parent),
dim AS (
  SELECT ps.uic, ps.nom_gare, ps.trigramme, ps.segment_drg,
         COALESCE(ps.latitude, lst.lat) AS latitude, COALESCE(ps.longitude, lst.lon) AS longitude,
         COALESCE(lst.commune, '') AS commune, COALESCE(lst.departemen, '') AS departement,
         plat.gtfs_stop_id, COALESCE(bikes.places, 0) AS places_velo
  FROM ps LEFT JOIN lst ON ps.uic = lst.uic LEFT JOIN plat ON ps.uic = plat.uic
       LEFT JOIN (SELECT upper(trim(code_gare)) AS trigramme,
                         CAST(max(TRY_CAST(trim(nombre_de_places_decembre_2024) AS DOUBLE)) AS INTEGER) AS places
                  FROM station_bike_parking GROUP BY ALL) bikes ON ps.trigramme = bikes.trigramme)
SELECT row_number() OVER (ORDER BY uic NULLS LAST) AS gare_key, * FROM dim
