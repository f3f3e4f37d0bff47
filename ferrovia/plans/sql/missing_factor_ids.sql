-- Curated factor ids with no passenger-km element row.
SELECT ademe_id FROM (VALUES ('43256'), ('43272'), ('43255'), ('43809'), ('48811'), ('43740')) AS c(ademe_id)
WHERE ademe_id NOT IN (SELECT element_id FROM emission_factor_rows
                       WHERE type_ligne = 'Elément' AND contains(unite_fr, 'passager.km'))
