SELECT 'drug_synonyms' AS seed, count(*) AS rows, count(DISTINCT drug_name_variant) AS distinct_keys
FROM (SELECT DISTINCT * FROM drug_synonyms)
UNION ALL
SELECT 'monitored_drugs', count(*), count(DISTINCT drug_name) FROM (SELECT DISTINCT * FROM monitored_drugs)
UNION ALL
SELECT 'positive_controls', count(*), count(DISTINCT (drug_name, reaction_name)) FROM (SELECT DISTINCT * FROM positive_controls)
