-- The six curated factors in grams per passenger-km.
WITH curated(ademe_id, mode, mode_label, category, distance_basis, source_year) AS (VALUES
  ('43256', 'tgv', 'TGV', 'train', 'rail', 2022),
  ('43272', 'intercites', 'Intercites', 'train', 'rail', 2022),
  ('43255', 'ter', 'TER', 'train', 'rail', 2022),
  ('43809', 'voiture', 'Voiture moyenne', 'voiture', 'road', 2023),
  ('48811', 'avion', 'Avion court-courrier', 'avion', 'great_circle', 2023),
  ('43740', 'autocar', 'Autocar (longue distance)', 'autocar', 'road', 2024)),
p AS (SELECT * FROM emission_factor_rows WHERE type_ligne = 'Elément' AND contains(unite_fr, 'passager.km'))
SELECT c.mode, c.mode_label, c.category,
       round(CAST(replace(trim(p.valeur_totale), ',', '.') AS DOUBLE) * 1000, 3) AS gco2e_per_km,
       c.distance_basis, c.ademe_id,
       'ADEME Base Carbone - ' || CASE WHEN p.source = '' THEN 'element ' || c.ademe_id ELSE p.source END AS source,
       c.source_year, p.nom_fr AS notes
FROM p JOIN curated c ON p.element_id = c.ademe_id
