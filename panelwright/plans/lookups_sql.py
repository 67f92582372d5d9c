"""Reference SQL for the expected output of the lookup jobs."""

from panelwright.plans.common_sql import alphanumeric, recode_value

APPLY_POST_UNION_LOOKUPS = f"""
SELECT row_id,
       coalesce((SELECT new_value FROM corrections
                 WHERE dataset_name = 'cohort' AND record_id = r.participant_id AND old_value = r.study_cohort
                 ORDER BY correction_id LIMIT 1), r.study_cohort) AS study_cohort,
       {recode_value("travel_country", "r.travel_country")} AS travel_country, r.travel_country AS travel_country_raw,
       tenure_group, upper(vaccine_type_other) AS vaccine_type_other,
       concat_ws('-', visit_id, participant_id) AS response_id
FROM survey_responses r LEFT JOIN household_samples USING (household_id)
"""

JOIN_PARTICIPANT_LOOKUP = """
SELECT row_id, participant_id, p.sex, coalesce(p.date_of_birth, r.date_of_birth) AS date_of_birth,
       coalesce(r.work_status, p.work_status, 'N/A') AS work_status, survey_status, region_code
FROM survey_responses r LEFT JOIN participants p USING (participant_id) WHERE participant_id IS NOT NULL
UNION ALL
SELECT row_id, participant_id, sex, date_of_birth, work_status, 'Unjoinable', NULL
FROM survey_responses WHERE participant_id IS NULL
"""

LOOKUP_KEY_CONFLICTS = f"""
WITH entries(lookup_name, key_1, key_2, value) AS (
    SELECT 'cohort', record_id, old_value, new_value FROM corrections WHERE dataset_name = 'cohort'
    UNION ALL SELECT 'postcode', {alphanumeric("postcode")}, NULL, area_code FROM postcode_areas
    UNION ALL SELECT origin, upper(job_title), upper(job_role), code FROM occupation_codes WHERE origin = 'resolution'
)
SELECT lookup_name, key_1, key_2, count(*) AS row_count,
       count(DISTINCT value) + bool_or(value IS NULL)::INT AS distinct_values
FROM entries GROUP BY ALL HAVING count(*) > 1
"""
