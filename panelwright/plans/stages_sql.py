"""Reference SQL for the expected export of the default pipeline stages."""

from panelwright.plans.common_sql import HISTORY_WINDOW, age

RUN_SURVEY_STAGES = f"""
WITH staged AS (
    SELECT row_id, participant_id, r.visit_datetime::TIMESTAMP AS visit_time, language_preference,
           (row_number() OVER history)::INT AS visit_order, last_value(job_title IGNORE NULLS) OVER history AS title,
           {age("p.date_of_birth", "visit_datetime::DATE")} AS age_at_visit,
           survey_version, r.household_id, visit_id, window_start, window_end
    FROM survey_responses r LEFT JOIN participants p USING (participant_id) WINDOW history AS ({HISTORY_WINDOW})
)
SELECT row_id, participant_id, visit_time AS visit_datetime, language_preference, visit_order, title AS job_title,
       age_at_visit
FROM staged WHERE survey_version = 4
QUALIFY count(visit_id) OVER (PARTITION BY visit_id) = 1 AND household_id IS NOT NULL AND participant_id IS NOT NULL
    AND window_start IS NOT NULL AND window_end IS NOT NULL
"""
