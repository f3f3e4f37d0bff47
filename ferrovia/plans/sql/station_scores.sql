-- Station attractiveness scores from six percentile ranks.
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
fallback AS (SELECT avg(greatest(nb_poi, 1)) AS m FROM base),
lookup(dep, region, pos) AS (VALUES
  ('AIN', 'Auvergne-Rhone-Alpes', 0),
  ('ALLIER', 'Auvergne-Rhone-Alpes', 1),
  ('ARDECHE', 'Auvergne-Rhone-Alpes', 2),
  ('CANTAL', 'Auvergne-Rhone-Alpes', 3),
  ('DROME', 'Auvergne-Rhone-Alpes', 4),
  ('ISERE', 'Auvergne-Rhone-Alpes', 5),
  ('LOIRE', 'Auvergne-Rhone-Alpes', 6),
  ('HAUTE LOIRE', 'Auvergne-Rhone-Alpes', 7),
  ('PUY DE DOME', 'Auvergne-Rhone-Alpes', 8),
  ('RHONE', 'Auvergne-Rhone-Alpes', 9),
  ('SAVOIE', 'Auvergne-Rhone-Alpes', 10),
  ('HAUTE SAVOIE', 'Auvergne-Rhone-Alpes', 11),
  ('COTE D OR', 'Bourgogne-Franche-Comte', 12),
  ('DOUBS', 'Bourgogne-Franche-Comte', 13),
  ('JURA', 'Bourgogne-Franche-Comte', 14),
  ('NIEVRE', 'Bourgogne-Franche-Comte', 15),
  ('HAUTE SAONE', 'Bourgogne-Franche-Comte', 16),
  ('SAONE ET LOIRE', 'Bourgogne-Franche-Comte', 17),
  ('YONNE', 'Bourgogne-Franche-Comte', 18),
  ('TERRITOIRE DE BELFORT', 'Bourgogne-Franche-Comte', 19),
  ('COTES D ARMOR', 'Bretagne', 20),
  ('FINISTERE', 'Bretagne', 21),
  ('ILLE ET VILAINE', 'Bretagne', 22),
  ('MORBIHAN', 'Bretagne', 23),
  ('CHER', 'Centre-Val de Loire', 24),
  ('EURE ET LOIR', 'Centre-Val de Loire', 25),
  ('INDRE', 'Centre-Val de Loire', 26),
  ('INDRE ET LOIRE', 'Centre-Val de Loire', 27),
  ('LOIR ET CHER', 'Centre-Val de Loire', 28),
  ('LOIRET', 'Centre-Val de Loire', 29),
  ('CORSE DU SUD', 'Corse', 30),
  ('HAUTE CORSE', 'Corse', 31),
  ('ARDENNES', 'Grand Est', 32),
  ('AUBE', 'Grand Est', 33),
  ('MARNE', 'Grand Est', 34),
  ('HAUTE MARNE', 'Grand Est', 35),
  ('MEURTHE ET MOSELLE', 'Grand Est', 36),
  ('MEUSE', 'Grand Est', 37),
  ('MOSELLE', 'Grand Est', 38),
  ('BAS RHIN', 'Grand Est', 39),
  ('HAUT RHIN', 'Grand Est', 40),
  ('VOSGES', 'Grand Est', 41),
  ('AISNE', 'Hauts-de-France', 42),
  ('NORD', 'Hauts-de-France', 43),
  ('OISE', 'Hauts-de-France', 44),
  ('PAS DE CALAIS', 'Hauts-de-France', 45),
  ('SOMME', 'Hauts-de-France', 46),
  ('PARIS', 'Ile-de-France', 47),
  ('SEINE ET MARNE', 'Ile-de-France', 48),
  ('YVELINES', 'Ile-de-France', 49),
  ('ESSONNE', 'Ile-de-France', 50),
  ('HAUTS DE SEINE', 'Ile-de-France', 51),
  ('SEINE SAINT DENIS', 'Ile-de-France', 52),
  ('VAL DE MARNE', 'Ile-de-France', 53),
  ('VAL D OISE', 'Ile-de-France', 54),
  ('CALVADOS', 'Normandie', 55),
  ('EURE', 'Normandie', 56),
  ('MANCHE', 'Normandie', 57),
  ('ORNE', 'Normandie', 58),
  ('SEINE MARITIME', 'Normandie', 59),
  ('CHARENTE', 'Nouvelle-Aquitaine', 60),
  ('CHARENTE MARITIME', 'Nouvelle-Aquitaine', 61),
  ('CORREZE', 'Nouvelle-Aquitaine', 62),
  ('CREUSE', 'Nouvelle-Aquitaine', 63),
  ('DORDOGNE', 'Nouvelle-Aquitaine', 64),
  ('GIRONDE', 'Nouvelle-Aquitaine', 65),
  ('LANDES', 'Nouvelle-Aquitaine', 66),
  ('LOT ET GARONNE', 'Nouvelle-Aquitaine', 67),
  ('PYRENEES ATLANTIQUES', 'Nouvelle-Aquitaine', 68),
  ('DEUX SEVRES', 'Nouvelle-Aquitaine', 69),
  ('VIENNE', 'Nouvelle-Aquitaine', 70),
  ('HAUTE VIENNE', 'Nouvelle-Aquitaine', 71),
  ('ARIEGE', 'Occitanie', 72),
  ('AUDE', 'Occitanie', 73),
  ('AVEYRON', 'Occitanie', 74),
  ('GARD', 'Occitanie', 75),
  ('HAUTE GARONNE', 'Occitanie', 76),
  ('GERS', 'Occitanie', 77),
  ('HERAULT', 'Occitanie', 78),
  ('LOT', 'Occitanie', 79),
  ('LOZERE', 'Occitanie', 80),
  ('HAUTES PYRENEES', 'Occitanie', 81),
  ('PYRENEES ORIENTALES', 'Occitanie', 82),
  ('TARN', 'Occitanie', 83),
  ('TARN ET GARONNE', 'Occitanie', 84),
  ('LOIRE ATLANTIQUE', 'Pays de la Loire', 85),
  ('MAINE ET LOIRE', 'Pays de la Loire', 86),
  ('MAYENNE', 'Pays de la Loire', 87),
  ('SARTHE', 'Pays de la Loire', 88),
  ('VENDEE', 'Pays de la Loire', 89),
  ('ALPES DE HAUTE PROVENCE', 'Provence-Alpes-Cote d''Azur', 90),
  ('HAUTES ALPES', 'Provence-Alpes-Cote d''Azur', 91),
  ('ALPES MARITIMES', 'Provence-Alpes-Cote d''Azur', 92),
  ('BOUCHES DU RHONE', 'Provence-Alpes-Cote d''Azur', 93),
  ('VAR', 'Provence-Alpes-Cote d''Azur', 94),
  ('VAUCLUSE', 'Provence-Alpes-Cote d''Azur', 95)),
rlst0 AS (
  SELECT *, CASE WHEN length(code_uic) < 8 THEN lpad(code_uic, 8, '0') ELSE code_uic END AS uic,
         CASE WHEN regexp_full_match(replace(trim(y_wgs84), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(y_wgs84), ',', '.') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(replace(trim(x_wgs84), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(x_wgs84), ',', '.') AS DOUBLE) END AS lon
  FROM station_listing),
rlst AS (SELECT * FROM rlst0 WHERE lat BETWEEN 41 AND 52 AND lon BETWEEN -5.5 AND 10
        QUALIFY row_number() OVER (PARTITION BY uic ORDER BY code_ligne NULLS LAST, libelle NULLS LAST,
                x_wgs84 NULLS LAST, y_wgs84 NULLS LAST, commune NULLS LAST, departemen NULLS LAST,
                fret NULLS LAST, voyageurs NULLS LAST) = 1),
normed AS (
  SELECT uic, departemen AS departement,
         trim(regexp_replace(regexp_replace(upper(strip_accents(COALESCE(departemen, ''))), '[-'']', ' ', 'g'), '\s+', ' ', 'g')) AS departement_norm
  FROM rlst),
cand AS (
  SELECT n.departement_norm, l.region, CASE WHEN n.departement_norm = l.dep THEN 0 ELSE 1 END AS inexact, l.pos
  FROM (SELECT DISTINCT departement_norm FROM normed WHERE departement_norm <> '') n
  JOIN lookup l ON n.departement_norm = l.dep OR starts_with(n.departement_norm, l.dep) OR starts_with(l.dep, n.departement_norm)),
best AS (SELECT departement_norm, arg_min(region, inexact * 1000 + pos) AS region_admin FROM cand GROUP BY departement_norm),
rt AS (
  SELECT CASE WHEN length(code_uic) < 8 THEN lpad(code_uic, 8, '0') ELSE code_uic END AS uic,
         unnest([{'y': 2015, 'v': total_voyageurs_2015}, {'y': 2016, 'v': total_voyageurs_2016},
                 {'y': 2017, 'v': total_voyageurs_2017}, {'y': 2018, 'v': total_voyageurs_2018},
                 {'y': 2019, 'v': total_voyageurs_2019}, {'y': 2020, 'v': total_voyageurs_2020},
                 {'y': 2021, 'v': total_voyageurs_2021}, {'y': 2022, 'v': total_voyageurs_2022},
                 {'y': 2023, 'v': total_voyageurs_2023}, {'y': 2024, 'v': total_voyageurs_2024}]) AS yv
  FROM station_ridership),
n AS (
  SELECT uic, CAST(yv.y AS INTEGER) AS annee,
         COALESCE(CASE WHEN regexp_full_match(replace(trim(yv.v), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN CAST(trunc(CAST(replace(trim(yv.v), ',', '.') AS DOUBLE)) AS BIGINT) END, 0) AS total_voyageurs
  FROM rt),
rl AS (SELECT * FROM n WHERE total_voyageurs > 0)
,
am AS (SELECT code_uic AS uic_raw,
       CASE WHEN length(code_uic) < 8 THEN lpad(code_uic, 8, '0') ELSE code_uic END AS uic,
       nom_gare,
       CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}') THEN try_strptime(trim(date) || '-01', '%Y-%m-%d')
                 WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE) AS date_mensuel,
       COALESCE(CASE WHEN regexp_full_match(replace(trim(total_prestations), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(trunc(CAST(replace(trim(total_prestations), ',', '.') AS DOUBLE)) AS BIGINT) END, 0) AS total_pmr,
       prestations_arrivee, prestations_depart
FROM station_assistance
),
pp AS (
  SELECT service, region,
         CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}') THEN try_strptime(trim(date) || '-01', '%Y-%m-%d')
                   WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE) AS date_mois,
         CASE WHEN regexp_full_match(replace(trim(taux_regularite), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(taux_regularite), ',', '.') AS DOUBLE) END AS taux_regularite
  FROM punctuality_monthly),
fp AS (SELECT 'TER' AS type_service, region, taux_regularite, year(date_mois) AS annee FROM pp WHERE service = 'TER'),
ter_map(name, region_now) AS (VALUES
  ('Alsace', 'Grand Est'),
  ('Lorraine', 'Grand Est'),
  ('Champagne Ardenne', 'Grand Est'),
  ('Grand Est', 'Grand Est'),
  ('Bourgogne', 'Bourgogne-Franche-Comte'),
  ('Franche Comté', 'Bourgogne-Franche-Comte'),
  ('Bourgogne-Franche-Comté', 'Bourgogne-Franche-Comte'),
  ('Auvergne', 'Auvergne-Rhone-Alpes'),
  ('Rhône Alpes', 'Auvergne-Rhone-Alpes'),
  ('Auvergne-Rhône-Alpes', 'Auvergne-Rhone-Alpes'),
  ('Basse Normandie', 'Normandie'),
  ('Haute Normandie', 'Normandie'),
  ('Normandie', 'Normandie'),
  ('Centre', 'Centre-Val de Loire'),
  ('Centre Val-de-Loire', 'Centre-Val de Loire'),
  ('Nord Pas de Calais', 'Hauts-de-France'),
  ('Picardie', 'Hauts-de-France'),
  ('Hauts-de-France', 'Hauts-de-France'),
  ('Etoile Amiens', 'Hauts-de-France'),
  ('Aquitaine', 'Nouvelle-Aquitaine'),
  ('Limousin', 'Nouvelle-Aquitaine'),
  ('Poitou Charentes', 'Nouvelle-Aquitaine'),
  ('Nouvelle Aquitaine', 'Nouvelle-Aquitaine'),
  ('Languedoc Roussillon', 'Occitanie'),
  ('Midi Pyrénées', 'Occitanie'),
  ('Occitanie', 'Occitanie'),
  ('Provence Alpes Côte d''Azur', 'Provence-Alpes-Cote d''Azur'),
  ('Sud Azur', 'Provence-Alpes-Cote d''Azur'),
  ('Bretagne', 'Bretagne'),
  ('Pays-de-la-Loire', 'Pays de la Loire'),
  ('Loire Océan', 'Pays de la Loire')),
means AS (SELECT m.region_now, COALESCE(avg(fp.taux_regularite) FILTER (WHERE fp.annee >= 2018), avg(fp.taux_regularite)) AS taux
          FROM fp JOIN ter_map m ON fp.region = m.name
          WHERE fp.type_service = 'TER' AND fp.taux_regularite IS NOT NULL GROUP BY m.region_now),
national AS (SELECT avg(taux) AS t FROM means),
means_n AS (SELECT region_now, taux, trim(regexp_replace(regexp_replace(upper(strip_accents(COALESCE(region_now, ''))), '[-'']', ' ', 'g'), '\s+', ' ', 'g')) AS k, row_number() OVER (ORDER BY region_now) AS r FROM means),
st_reg AS (SELECT d.gare_key, d.uic, n.region_admin FROM dimk d LEFT JOIN (
             SELECT nn.uic, b.region_admin FROM normed nn LEFT JOIN best b ON nn.departement_norm = b.departement_norm) n
           ON d.uic = n.uic),
st_norm AS (SELECT gare_key, region_admin, trim(regexp_replace(regexp_replace(upper(strip_accents(COALESCE(region_admin, ''))), '[-'']', ' ', 'g'), '\s+', ' ', 'g')) AS k FROM st_reg),
st_match AS (SELECT s.gare_key, arg_min(m.taux, CASE WHEN s.k = m.k THEN 0 ELSE 1 END * 1000 + m.r) AS taux
             FROM st_norm s JOIN means_n m ON s.k <> '' AND (s.k = m.k OR starts_with(s.k, m.k) OR starts_with(m.k, s.k))
             GROUP BY s.gare_key),
punct_st AS (SELECT s.gare_key, s.region_admin,
                    CASE WHEN s.region_admin IS NULL OR s.region_admin IN ('Ile-de-France', 'Corse') THEN (SELECT t FROM national)
                         ELSE COALESCE(sm.taux, (SELECT t FROM national)) END AS taux_regularite
             FROM st_norm s LEFT JOIN st_match sm USING (gare_key)),
fr AS (SELECT d.gare_key, max(rl.total_voyageurs) AS v FROM rl JOIN dimk d ON rl.uic = d.uic GROUP BY d.gare_key),
acc AS (SELECT uic, sum(total_pmr) AS s FROM am GROUP BY uic),
dens_t AS (SELECT b.gare_key, b.nb_poi, COALESCE(dept.m, (SELECT m FROM fallback)) AS moy_poi_dept,
                  b.nb_poi / COALESCE(dept.m, (SELECT m FROM fallback)) AS nb_poi_relatif
           FROM base b LEFT JOIN dept ON b.departement IS NOT DISTINCT FROM dept.departement),
sbase AS (
  SELECT d.gare_key, d.uic, d.nom_gare, d.departement, ps.region_admin, d.latitude, d.longitude,
         dt.nb_poi, dt.nb_poi_relatif, dt.moy_poi_dept, COALESCE(c5.nb_familles, 0) AS nb_familles,
         COALESCE(fr.v, 0) AS voyageurs, CAST(COALESCE(acc.s, 0) AS BIGINT) AS total_pmr_cumul, d.places_velo,
         ps.taux_regularite
  FROM dimk d JOIN dens_t dt USING (gare_key) LEFT JOIN counts c5 ON c5.gare_key = d.gare_key AND c5.rayon_km = 5
       LEFT JOIN fr ON fr.gare_key = d.gare_key LEFT JOIN acc ON acc.uic = d.uic
       JOIN punct_st ps ON ps.gare_key = d.gare_key),
pct AS (
  SELECT *,
    100.0 * ((rank() OVER (ORDER BY round(nb_poi_relatif, 9)) - 1) + (count(*) OVER (PARTITION BY round(nb_poi_relatif, 9)) + 1) / 2.0) / count(*) OVER () AS p1,
    100.0 * ((rank() OVER (ORDER BY round(nb_familles, 9)) - 1) + (count(*) OVER (PARTITION BY round(nb_familles, 9)) + 1) / 2.0) / count(*) OVER () AS p2,
    100.0 * ((rank() OVER (ORDER BY round(voyageurs, 9)) - 1) + (count(*) OVER (PARTITION BY round(voyageurs, 9)) + 1) / 2.0) / count(*) OVER () AS p3,
    100.0 * ((rank() OVER (ORDER BY round(total_pmr_cumul, 9)) - 1) + (count(*) OVER (PARTITION BY round(total_pmr_cumul, 9)) + 1) / 2.0) / count(*) OVER () AS p4,
    100.0 * ((rank() OVER (ORDER BY round(places_velo, 9)) - 1) + (count(*) OVER (PARTITION BY round(places_velo, 9)) + 1) / 2.0) / count(*) OVER () AS p5,
    100.0 * ((rank() OVER (ORDER BY round(taux_regularite, 9)) - 1) + (count(*) OVER (PARTITION BY round(taux_regularite, 9)) + 1) / 2.0) / count(*) OVER () AS p6
  FROM sbase),
scores AS (
  SELECT gare_key, uic, nom_gare, departement, region_admin, latitude, longitude, nb_poi, nb_poi_relatif, moy_poi_dept,
         nb_familles, voyageurs, total_pmr_cumul, places_velo, taux_regularite,
         round_even(0.3 * p1 + 0.7 * p2, 1) AS score_tourisme, round_even(p3, 1) AS score_frequentation,
         round_even(0.5 * p4 + 0.5 * p5, 1) AS score_accessibilite, round_even(p6, 1) AS score_regularite,
         round_even(0.40 * (0.3 * p1 + 0.7 * p2) + 0.20 * p3 + 0.25 * (0.5 * p4 + 0.5 * p5) + 0.15 * p6, 1) AS score_global
  FROM pct)
SELECT * FROM scores
