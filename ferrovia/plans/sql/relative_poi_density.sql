-- POI count within 5 km relative to the department mean of stations having POIs.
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
pieces AS (SELECT poi_id, replace(trim(unnest(string_split(type, ';'))), 'schema:', '') AS categorie FROM silver),
cats AS (
  SELECT DISTINCT poi_id, categorie, COALESCE(fam.f, categorie) AS categorie_fr
  FROM pieces LEFT JOIN (VALUES
    ('Church','Patrimoine religieux'),('Chapel','Patrimoine religieux'),('ReligiousSite','Patrimoine religieux'),
    ('Cathedral','Patrimoine religieux'),('Castle','Chateaux & monuments'),('Palace','Chateaux & monuments'),
    ('RemarkableBuilding','Chateaux & monuments'),('Monument','Chateaux & monuments'),('Museum','Musees & culture'),
    ('ArtGallery','Musees & culture'),('CulturalSite','Musees & culture'),('Library','Musees & culture'),
    ('Landform','Nature & paysage'),('NaturalHeritage','Nature & paysage'),('ViewPoint','Nature & paysage'),
    ('Cave','Nature & paysage'),('Beach','Plages & littoral'),('Park','Parcs & jardins'),
    ('ParkAndGarden','Parcs & jardins'),('Garden','Parcs & jardins'),('SportsAndLeisurePlace','Loisirs & sport'),
    ('ThemePark','Loisirs & sport'),('Zoo','Loisirs & sport'),('Aquarium','Loisirs & sport'),
    ('WalkingTour','Randonnee & velo'),('HikingRoute','Randonnee & velo'),('CyclingRoute','Randonnee & velo'),
    ('TechnicalHeritage','Patrimoine technique'),('Lighthouse','Patrimoine technique'),
    ('RemembranceSite','Memoire & histoire'),('ArcheologicalSite','Memoire & histoire'),
    ('CityHeritage','Memoire & histoire'),('Winery','Vignobles & terroir'),('Farm','Vignobles & terroir'),
    ('Product','Vignobles & terroir'),('EntertainmentAndEvent','Evenements & spectacles'),
    ('Festival','Evenements & spectacles'),('LocalTouristOffice','Services touristiques'),
    ('LocalBusiness','Services touristiques'),('Accommodation','Hebergement & restauration'),
    ('Hotel','Hebergement & restauration'),('Restaurant','Hebergement & restauration'),
    ('FoodEstablishment','Hebergement & restauration')) AS fam(c, f) ON pieces.categorie = fam.c
  WHERE categorie NOT IN ('PlaceOfInterest', 'PointOfInterest', 'Thing', '') AND length(categorie) > 2),
dimcat AS (
  SELECT row_number() OVER (ORDER BY categorie) AS categorie_key, categorie, COALESCE(g.f, 'Autre') AS famille
  FROM (SELECT DISTINCT categorie FROM cats) d LEFT JOIN (VALUES
    ('Church','Patrimoine religieux'),('Chapel','Patrimoine religieux'),('ReligiousSite','Patrimoine religieux'),
    ('Castle','Chateaux & monuments'),('RemarkableBuilding','Chateaux & monuments'),('Monument','Chateaux & monuments'),
    ('Museum','Musees & culture'),('CulturalSite','Musees & culture'),('Library','Musees & culture'),
    ('Landform','Nature & paysage'),('NaturalHeritage','Nature & paysage'),('ViewPoint','Nature & paysage'),
    ('Beach','Plages & littoral'),('Park','Parcs & jardins'),('ParkAndGarden','Parcs & jardins'),
    ('SportsAndLeisurePlace','Loisirs & sport'),('ThemePark','Loisirs & sport'),('WalkingTour','Randonnee & velo'),
    ('HikingRoute','Randonnee & velo'),('TechnicalHeritage','Patrimoine technique'),('CityHeritage','Memoire & histoire'),
    ('Winery','Vignobles & terroir'),('Product','Vignobles & terroir'),('EntertainmentAndEvent','Evenements & spectacles'),
    ('LocalTouristOffice','Services touristiques'),('LocalBusiness','Services touristiques'),
    ('Accommodation','Hebergement & restauration'),('Restaurant','Hebergement & restauration')) AS g(c, f)
  ON d.categorie = g.c),
reg AS (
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
                  FROM station_bike_parking GROUP BY ALL) bikes ON ps.trigramme = bikes.trigramme),
dimk AS (SELECT row_number() OVER (ORDER BY uic NULLS LAST) AS gare_key, * FROM dim)
,
pairs AS (
  SELECT d.gare_key, d.uic, s.poi_id,
         round_even(sqrt(power(radians(d.longitude - 2.5) * cos(radians(46.6)) * 6371 - radians(s.longitude - 2.5) * cos(radians(46.6)) * 6371, 2)
                   + power(radians(d.latitude - 46.6) * 6371 - radians(s.latitude - 46.6) * 6371, 2)), 3) AS distance_km,
         sqrt(power(radians(d.longitude - 2.5) * cos(radians(46.6)) * 6371 - radians(s.longitude - 2.5) * cos(radians(46.6)) * 6371, 2)
              + power(radians(d.latitude - 46.6) * 6371 - radians(s.latitude - 46.6) * 6371, 2)) AS raw_km
  FROM dimk d, silver s
  WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL),
prox AS (
  SELECT gare_key, uic, poi_id, distance_km,
         CASE WHEN distance_km <= 2 THEN 1 ELSE 0 END AS dans_2km, CASE WHEN distance_km <= 5 THEN 1 ELSE 0 END AS dans_5km,
         CASE WHEN distance_km <= 20 THEN 1 ELSE 0 END AS dans_20km, CASE WHEN distance_km <= 50 THEN 1 ELSE 0 END AS dans_50km
  FROM pairs WHERE raw_km <= 50),
fams0 AS (SELECT c.poi_id, list_distinct(list(d.famille) FILTER (WHERE d.famille <> 'Autre')) AS fl
          FROM cats c JOIN dimcat d USING (categorie) GROUP BY c.poi_id),
fams AS (SELECT poi_id, unnest(CASE WHEN len(fl) > 0 THEN fl ELSE ['Autre'] END) AS famille FROM fams0),
radii AS (
  SELECT gare_key, poi_id, 2 AS rayon_km FROM prox WHERE dans_2km = 1 UNION ALL
  SELECT gare_key, poi_id, 5 FROM prox WHERE dans_5km = 1 UNION ALL
  SELECT gare_key, poi_id, 20 FROM prox WHERE dans_20km = 1 UNION ALL
  SELECT gare_key, poi_id, 50 FROM prox WHERE dans_50km = 1),
rf AS (SELECT r.gare_key, r.poi_id, r.rayon_km, COALESCE(f.famille, 'Autre') AS famille
       FROM radii r LEFT JOIN fams f USING (poi_id)),
counts AS (SELECT gare_key, rayon_km, count(DISTINCT poi_id) AS nb_poi, count(DISTINCT famille) AS nb_familles
           FROM rf GROUP BY gare_key, rayon_km),
base AS (SELECT d.gare_key, d.departement, COALESCE(c.nb_poi, 0) AS nb_poi
         FROM dimk d LEFT JOIN counts c ON d.gare_key = c.gare_key AND c.rayon_km = 5),
dept AS (SELECT departement, avg(nb_poi) AS m FROM base WHERE nb_poi > 0 GROUP BY departement),
fallback AS (SELECT avg(greatest(nb_poi, 1)) AS m FROM base)
SELECT b.gare_key, b.departement, b.nb_poi, COALESCE(dept.m, (SELECT m FROM fallback)) AS moy_poi_dept,
       b.nb_poi / COALESCE(dept.m, (SELECT m FROM fallback)) AS nb_poi_relatif
FROM base b LEFT JOIN dept ON b.departement IS NOT DISTINCT FROM dept.departement
