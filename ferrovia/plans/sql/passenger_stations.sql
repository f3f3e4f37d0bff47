-- Passenger stations: padded UIC, upper-case trigram, position split at commas, France, one per UIC.
WITH t AS (
  SELECT CASE WHEN length(trim(code_uic)) < 8 THEN lpad(trim(code_uic), 8, '0') ELSE trim(code_uic) END AS uic,
         nom_gare, upper(trim(trigramme)) AS trigramme, segment_drg,
         CASE WHEN regexp_full_match(trim(split_part(position_geographique, ',', 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(split_part(position_geographique, ',', 1)) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(split_part(position_geographique, ',', 2)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(split_part(position_geographique, ',', 2)) AS DOUBLE) END AS longitude,
         code_commune, CAST(id_gare AS BIGINT) AS id_gare
  FROM station_registry)
SELECT uic, nom_gare, trigramme, segment_drg, latitude, longitude, code_commune, id_gare
FROM t WHERE latitude BETWEEN 41 AND 52 AND longitude BETWEEN -5.5 AND 10
QUALIFY row_number() OVER (PARTITION BY uic ORDER BY id_gare NULLS LAST) = 1
