-- Regional-train punctuality per present-day region and year.
WITH ter_map(name, region_now) AS (VALUES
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
p AS (
  SELECT region,
         year(CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}') THEN try_strptime(trim(date) || '-01', '%Y-%m-%d')
                        WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE)) AS annee,
         CASE WHEN regexp_full_match(replace(trim(taux_regularite), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(taux_regularite), ',', '.') AS DOUBLE) END AS taux,
         CASE WHEN regexp_full_match(replace(trim(trains_programmes), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trunc(CAST(replace(trim(trains_programmes), ',', '.') AS DOUBLE)) AS BIGINT) END AS tp,
         CASE WHEN regexp_full_match(replace(trim(trains_circules), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trunc(CAST(replace(trim(trains_circules), ',', '.') AS DOUBLE)) AS BIGINT) END AS tc
  FROM punctuality_monthly WHERE service = 'TER')
SELECT m.region_now AS region, CAST(p.annee AS INTEGER) AS annee, avg(p.taux) AS taux_moyen, count(p.taux) AS nb_mois,
       sum(p.tp) AS trains_programmes, sum(p.tc) AS trains_circules
FROM p JOIN ter_map m ON p.region = m.name
WHERE p.annee IS NOT NULL
GROUP BY m.region_now, p.annee
