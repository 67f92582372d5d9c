"""Reference SQL for the expected output of the visit jobs."""

from panelwright.plans.common_sql import HISTORY_WINDOW

DERIVE_VISIT_HISTORY = f"""
WITH households AS (
    SELECT household_id, row_number() OVER (ORDER BY household_id) AS ordered_household_id,
           min(visit_datetime)::TIMESTAMP AS household_first_visit,
           (max(visit_datetime) FILTER (visit_status NOT IN ('Cancelled', 'Patient did not attend')))::TIMESTAMP
               AS last_attended_visit
    FROM survey_responses WHERE household_id IS NOT NULL GROUP BY household_id
)
SELECT row_id, (row_number() OVER ({HISTORY_WINDOW}))::INT AS visit_order, ordered_household_id, household_first_visit,
       last_attended_visit, n::INT AS days_since_enrolment, (n // 14)::INT AS fortnights_since_enrolment,
       CASE WHEN n < 14 THEN 1 WHEN n < 21 THEN 2 WHEN n < 28 THEN 3 WHEN n >= 28 THEN least(n // 28 + 3, 202)::INT END
           AS visit_number
FROM (SELECT *, visit_datetime::DATE - household_first_visit::DATE AS n
      FROM survey_responses LEFT JOIN households USING (household_id))
"""

FILL_TRAVEL_FROM_LAST_CHANGE = f"""
WITH r AS (
    SELECT row_id, visit_datetime, last_value(CASE
        WHEN visit_datetime IS NULL OR return_date < DATE '2020-04-01' THEN NULL
        WHEN travel_country IS NOT NULL OR return_date IS NOT NULL THEN row_id
    END IGNORE NULLS) OVER ({HISTORY_WINDOW}) AS trip
    FROM survey_responses
)
SELECT r.row_id, CASE WHEN trip IS NOT NULL THEN 'Yes' WHEN r.visit_datetime IS NOT NULL THEN 'No' END AS been_abroad,
       t.travel_country, t.return_date
FROM r LEFT JOIN survey_responses t ON t.row_id = trip
"""

MULTIPLE_VISITS_PER_DAY = """
SELECT row_id, participant_id, visit_id, r.visit_datetime::TIMESTAMP AS visit_datetime,
       count(visit_id) OVER same_day AS visits_that_day
FROM survey_responses r WHERE participant_id IS NOT NULL AND r.visit_datetime IS NOT NULL
WINDOW same_day AS (PARTITION BY participant_id, r.visit_datetime::DATE)
QUALIFY visits_that_day > 1 AND r.visit_datetime = max(r.visit_datetime) OVER same_day
"""

CLASSIFY_RESPONSE_STATUS = """
WITH r AS (
    SELECT *, file_date::DATE AS today,
           CASE study_cohort WHEN 'Swab Only' THEN 1 WHEN 'Blood and Swab' THEN 2 WHEN 'Questionnaire Only' THEN 0 END
               AS required,
           (required >= 1 AND swab_barcode IS NULL)::INT + (required = 2 AND blood_barcode IS NULL)::INT AS missing
    FROM survey_responses WHERE survey_version >= 3
)
SELECT row_id,
       CASE WHEN today > window_end THEN 'Closed' WHEN today < window_start THEN 'New'
            WHEN window_start IS NOT NULL AND window_end IS NOT NULL THEN 'Open' END AS window_status,
       CASE WHEN completion_status IN ('Submitted', 'Completed') THEN 'Matched'
            WHEN window_end IS NULL THEN NULL
            WHEN completion_status IN ('Partially Completed', 'New') AND form_start_datetime IS NOT NULL
            THEN if(window_end > today, 'Temporary Orphan', 'Matched')
            WHEN completion_status = 'New' THEN if(window_end > today, 'Potential Orphan', 'Permanent Orphan')
       END AS merge_type,
       CASE WHEN required IS NULL THEN NULL
            WHEN completed_datetime IS NULL THEN if(required > 0 AND missing = 0, 'QNR', 'FNR')
            WHEN missing = 0 THEN NULL WHEN missing = required THEN 'TNR' ELSE 'FNR' END AS reason_code
FROM r
"""

SUMMARISE_WEB_FORMS = f"""
SELECT row_id,
       CASE WHEN completed_datetime IS NOT NULL OR completion_status = 'Submitted' THEN 'Submitted'
            WHEN completion_status IN ('Completed', 'Auto Completed') THEN 'Completed'
            WHEN form_start_datetime IS NULL THEN if(window_status = 'Open', 'New', NULL)
            WHEN window_status = 'Closed' THEN 'Completed'
            WHEN window_status IS NOT NULL THEN 'In progress' END AS form_progress,
       list_max(list_filter(
           [symptom_fever, symptom_cough, symptom_smell, symptom_taste, symptom_fatigue, symptom_headache,
            if(completion_status IN ('Submitted', 'Completed', 'Auto Completed', 'Partially Completed'), 'No', NULL)],
           lambda answer: answer IN ('Yes', 'No')
       )) AS any_symptom_now,
       CASE WHEN len(list_filter(had_symptoms, lambda entry: entry NOT LIKE 'None of these%')) > 0 THEN 'Yes'
            WHEN had_symptoms IS NOT NULL THEN 'No' END AS any_past_symptom
FROM survey_responses JOIN ({CLASSIFY_RESPONSE_STATUS}) USING (row_id)
"""
