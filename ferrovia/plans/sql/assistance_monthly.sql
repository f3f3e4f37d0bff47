-- Monthly assistance counts: padded UIC, parsed month, numeric total (0 when junk).
SELECT code_uic AS uic_raw,
       CASE WHEN length(code_uic) < 8 THEN lpad(code_uic, 8, '0') ELSE code_uic END AS uic,
       nom_gare,
       CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}') THEN try_strptime(trim(date) || '-01', '%Y-%m-%d')
                 WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE) AS date_mensuel,
       COALESCE(CASE WHEN regexp_full_match(replace(trim(total_prestations), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(trunc(CAST(replace(trim(total_prestations), ',', '.') AS DOUBLE)) AS BIGINT) END, 0) AS total_pmr,
       prestations_arrivee, prestations_depart
FROM station_assistance
