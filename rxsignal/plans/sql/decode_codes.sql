SELECT patient_sex, reaction_outcome,
       CASE WHEN patient_sex = 1 THEN 'Male' WHEN patient_sex = 2 THEN 'Female' ELSE 'Unknown' END AS patient_sex_label,
       CASE reaction_outcome WHEN 1 THEN 'Fatal' WHEN 2 THEN 'Serious' WHEN 3 THEN 'Hospitalized'
            WHEN 4 THEN 'Disability' WHEN 5 THEN 'Congenital Anomaly' ELSE 'Other' END AS outcome_label
FROM (SELECT DISTINCT patient_sex, reaction_outcome FROM bronze_reports)
