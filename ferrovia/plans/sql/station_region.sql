-- Present-day region of each listed station: exact normalised department name, then prefix.
WITH lookup(dep, region, pos) AS (VALUES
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
normed AS (
  SELECT uic, departemen AS departement,
         trim(regexp_replace(regexp_replace(upper(strip_accents(COALESCE(departemen, ''))), '[-'']', ' ', 'g'), '\s+', ' ', 'g')) AS departement_norm
  FROM lst),
cand AS (
  SELECT n.departement_norm, l.region, CASE WHEN n.departement_norm = l.dep THEN 0 ELSE 1 END AS inexact, l.pos
  FROM (SELECT DISTINCT departement_norm FROM normed WHERE departement_norm <> '') n
  JOIN lookup l ON n.departement_norm = l.dep OR starts_with(n.departement_norm, l.dep) OR starts_with(l.dep, n.departement_norm)),
best AS (SELECT departement_norm, arg_min(region, inexact * 1000 + pos) AS region_admin FROM cand GROUP BY departement_norm)
SELECT n.uic, n.departement, n.departement_norm, b.region_admin
FROM normed n LEFT JOIN best b ON n.departement_norm = b.departement_norm
