-- Element rows per passenger-km from the factor base, verbatim text.
SELECT element_id AS ademe_id, type_ligne, statut, nom_fr, attribut_fr, frontiere_fr, code_categorie,
       unite_fr, source, periode_validite, valeur_totale
FROM emission_factor_rows
WHERE type_ligne = 'Elément' AND contains(unite_fr, 'passager.km')
