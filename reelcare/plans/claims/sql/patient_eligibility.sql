-- uses: patient_profile
-- Flags are 0 or 1, so a product means "and" and the greatest means "or".
SELECT * EXCLUDE (unspecified, qualifies) FROM (
    SELECT *,
        dx_obesity * (bmi_band IN ('-', 'Other or unspecified obesity'))::INT AS unspecified,
        dx_obesity * (bmi_band IN ('BMI 30-34.9', 'BMI 35-39.9', 'BMI 40+'))::INT AS bmi_30_plus,
        dx_obesity * (bmi_band = 'BMI 27-29.9')::INT * comorbid AS bmi_27_comorbid,
        unspecified * comorbid * greatest(overweight, induced) AS unspecified_comorbid,
        preg_bariatric * comorbid AS pregnancy_comorbid,
        unspecified * morbid AS unspecified_morbid,
        greatest(bmi_30_plus, bmi_27_comorbid, unspecified_comorbid, pregnancy_comorbid,
            unspecified_morbid) AS qualifies,
        unspecified * pediatric AS unspecified_pediatric,
        unspecified_pediatric
            * (1 - greatest(bmi_27_comorbid, unspecified_comorbid, unspecified_morbid))
                AS pediatric_only,
        qualifies * (1 - pediatric_only) * (age_band NOT IN ('0-12', '13-17'))::INT
            AS pre_final_eligible,
        pre_final_eligible * (1 - rx_glp1) AS working_eligible,
        qualifies * (1 - unspecified_pediatric) AS final_eligible
    FROM patient_profile
)
