-- Category dimension keyed in code-point order, gold family map else Autre.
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
  ON d.categorie = g.c)
SELECT categorie_key, categorie, famille FROM dimcat
