SELECT patient_weight, drug_dose_value, CAST(patient_weight AS DECIMAL(10, 2)) AS patient_weight_kg,
       CASE WHEN regexp_full_match(drug_dose_value, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(drug_dose_value AS DECIMAL(18, 4)) END AS drug_dosage_value
FROM (SELECT DISTINCT patient_weight, drug_dose_value FROM bronze_reports)
