SELECT serious AS serious_code, seriousness_death AS death_code, seriousness_hospitalization AS hosp_code,
       seriousness_lifethreatening AS life_code, seriousness_disability AS disab_code, drug_characterization,
       coalesce(serious, 0) AS serious, coalesce(seriousness_death, 0) AS is_fatal,
       coalesce(seriousness_hospitalization, 0) AS is_hospitalized,
       coalesce(seriousness_lifethreatening, 0) AS is_life_threatening,
       coalesce(seriousness_disability, 0) AS is_disability,
       CASE WHEN drug_characterization = 1 THEN 1 ELSE 0 END AS is_suspect
FROM (SELECT DISTINCT serious, seriousness_death, seriousness_hospitalization, seriousness_lifethreatening,
                      seriousness_disability, drug_characterization FROM bronze_reports)
