SELECT DISTINCT patient_onsetage, patient_onsetage_unit,
       CASE
            WHEN patient_onsetage IS NULL THEN NULL
            WHEN patient_onsetage_unit = 800 THEN patient_onsetage * 10.0
            WHEN patient_onsetage_unit = 801 OR patient_onsetage_unit IS NULL THEN CAST(patient_onsetage AS DOUBLE)
            WHEN patient_onsetage_unit = 802 THEN CAST(patient_onsetage AS DOUBLE) / 12.0
            WHEN patient_onsetage_unit = 803 THEN CAST(patient_onsetage AS DOUBLE) / 52.0
            WHEN patient_onsetage_unit = 804 THEN CAST(patient_onsetage AS DOUBLE) / 365.0
            WHEN patient_onsetage_unit = 805 THEN CAST(patient_onsetage AS DOUBLE) / 8760.0
        END AS age_years
FROM bronze_reports
