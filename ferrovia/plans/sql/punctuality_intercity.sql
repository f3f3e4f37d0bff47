-- Monthly intercity punctuality per origin-destination line.
SELECT CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}') THEN try_strptime(trim(date) || '-01', '%Y-%m-%d') WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE) AS date_mois, gare_depart, gare_arrivee, CASE WHEN regexp_full_match(replace(trim(taux_regularite), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(trim(taux_regularite), ',', '.') AS DOUBLE) END AS taux_regularite,
       CASE WHEN regexp_full_match(replace(trim(trains_programmes), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(CAST(replace(trim(trains_programmes), ',', '.') AS DOUBLE)) AS BIGINT) END AS trains_programmes, CASE WHEN regexp_full_match(replace(trim(trains_circules), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(CAST(replace(trim(trains_circules), ',', '.') AS DOUBLE)) AS BIGINT) END AS trains_circules,
       'Intercites' AS type_service
FROM punctuality_monthly WHERE service = 'Intercites'
