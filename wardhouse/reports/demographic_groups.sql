-- Fragment: the demographics report over described_stays, in which patient tells patients apart.
SELECT gender,
       CASE WHEN year(date_of_birth) > 2006 THEN 'Under 18' WHEN year(date_of_birth) >= 1994 THEN '18-30'
            WHEN year(date_of_birth) >= 1974 THEN '31-50' WHEN year(date_of_birth) >= 1954 THEN '51-70'
            ELSE '70+' END AS age_group,
       state, insurance_provider, count(DISTINCT patient) AS patient_count, count(*) AS total_admissions,
       avg(treatment_cost) AS avg_treatment_cost
FROM described_stays GROUP BY ALL
