-- Mean regional-train punctuality since 2020 per published region name.
WITH p AS (
  SELECT region,
         CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}') THEN try_strptime(trim(date) || '-01', '%Y-%m-%d')
                   WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE) AS date_mois,
         CASE WHEN regexp_full_match(replace(trim(taux_regularite), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(taux_regularite), ',', '.') AS DOUBLE) END AS taux
  FROM punctuality_monthly WHERE service = 'TER')
SELECT region, avg(taux) AS taux FROM p
WHERE year(date_mois) >= 2020 AND taux IS NOT NULL
GROUP BY region
ORDER BY taux DESC, region NULLS LAST
