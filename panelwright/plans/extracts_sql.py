"""Reference SQL for the expected output of the coded extract."""

from panelwright.plans.common_sql import label

EXPORT_CODED_EXTRACT = rf"""
SELECT row_id, {label("code_sex", "sex")}::INT AS sex_code,
       {label("code_work_status", "work_status")}::INT AS work_code,
       {label("code_visit_status", "visit_status")}::INT AS status_code,
       lower(strftime(visit_datetime, '%d%b%Y %H:%M:%S')) AS visit_text,
       lower(strftime(date_of_birth, '%d%b%Y')) AS birth_text,
       nullif(regexp_replace(job_role, '[\r\n]', '', 'g'), '') AS job_text
FROM survey_responses WHERE survey_version IN (3, 4)
"""
