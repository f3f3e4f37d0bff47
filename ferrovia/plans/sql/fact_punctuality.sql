-- Regional and intercity monthly punctuality in one table with scope, year and month.
WITH p AS (
  SELECT service, region, gare_depart, gare_arrivee,
         CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}') THEN try_strptime(trim(date) || '-01', '%Y-%m-%d')
                   WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE) AS date_mois,
         CASE WHEN regexp_full_match(replace(trim(taux_regularite), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(taux_regularite), ',', '.') AS DOUBLE) END AS taux_regularite,
         CASE WHEN regexp_full_match(replace(trim(trains_programmes), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trunc(CAST(replace(trim(trains_programmes), ',', '.') AS DOUBLE)) AS BIGINT) END AS trains_programmes,
         CASE WHEN regexp_full_match(replace(trim(trains_circules), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trunc(CAST(replace(trim(trains_circules), ',', '.') AS DOUBLE)) AS BIGINT) END AS trains_circules
  FROM punctuality_monthly)
SELECT date_mois, 'TER' AS type_service, region AS perimetre, region, taux_regularite, trains_programmes,
       trains_circules, CAST(year(date_mois) AS INTEGER) AS annee, CAST(month(date_mois) AS INTEGER) AS mois
FROM p WHERE service = 'TER'
UNION ALL
SELECT date_mois, 'Intercites', gare_depart || ' -> ' || gare_arrivee, NULL, taux_regularite, trains_programmes,
       trains_circules, CAST(year(date_mois) AS INTEGER), CAST(month(date_mois) AS INTEGER)
FROM p WHERE service = 'Intercites'
