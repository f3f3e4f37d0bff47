-- Station list: padded UIC, WGS84 coordinates with decimal commas, France, one per UIC.
WITH t AS (
  SELECT *, CASE WHEN length(code_uic) < 8 THEN lpad(code_uic, 8, '0') ELSE code_uic END AS uic,
         CASE WHEN regexp_full_match(replace(trim(y_wgs84), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(y_wgs84), ',', '.') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(replace(trim(x_wgs84), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(x_wgs84), ',', '.') AS DOUBLE) END AS longitude
  FROM station_listing)
SELECT uic, libelle, fret, voyageurs, code_ligne, commune, departemen AS departement, latitude, longitude
FROM t WHERE latitude BETWEEN 41 AND 52 AND longitude BETWEEN -5.5 AND 10
QUALIFY row_number() OVER (PARTITION BY uic ORDER BY code_ligne NULLS LAST, libelle NULLS LAST,
        x_wgs84 NULLS LAST, y_wgs84 NULLS LAST, commune NULLS LAST, departemen NULLS LAST,
        fret NULLS LAST, voyageurs NULLS LAST) = 1
