SELECT drug_name, reaction_name, upper(trim(drug_name)) AS drug_name_raw,
       upper(trim(reaction_name)) AS reaction_name_std
FROM (SELECT DISTINCT drug_name, reaction_name FROM bronze_reports)
