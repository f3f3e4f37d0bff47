-- Yearly ridership in long format, positive totals only.
WITH t AS (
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
  FROM t)
SELECT * FROM n WHERE total_voyageurs > 0
