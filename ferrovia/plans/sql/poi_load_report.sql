-- Documents seen, parsed (a JSON object) and rejected.
WITH d AS (SELECT CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT' AS ok
           FROM poi_documents)
SELECT count(*) AS files, count(*) FILTER (WHERE ok) AS parsed, count(*) - count(*) FILTER (WHERE ok) AS rejected
FROM d
