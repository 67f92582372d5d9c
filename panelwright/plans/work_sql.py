"""Plain SQL definitions of the results of the employment-related jobs."""

from panelwright.plans.common_sql import HISTORY_WINDOW, yes_no


def _clean_text(column: str) -> str:
    spaced = rf"regexp_replace(upper({column}), '[-\t\n\v\f\r]', ' ', 'g')"
    cleaned = f"trim(regexp_replace(regexp_replace({spaced}, '[^A-Z0-9& ]', '', 'g'), ' +', ' ', 'g'))"
    return f"CASE WHEN {cleaned} NOT IN ('', 'NA', 'N A', 'NO', 'NONE', 'NOT APPLICABLE') THEN {cleaned} END"


def _forward_fill(column: str) -> str:
    return f"last_value({column} IGNORE NULLS) OVER ({HISTORY_WINDOW})"


CLEAN_JOB_TEXT = rf"""
SELECT row_id, job_title, job_role, concat_ws(' ', job_title, job_role) AS title_and_role,
       if(country LIKE '%.', rtrim(country[:-2], ' '), country) AS travel_country
FROM (
    SELECT row_id, {_clean_text("job_title")} AS job_title, {_clean_text("job_role")} AS job_role,
           trim(regexp_replace(upper(travel_country), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS country
    FROM survey_responses
)
"""

FILL_JOB_HISTORY = f"""
SELECT row_id, job_title, job_role, work_sector,
       if(work_sector NOT LIKE 'Health%', NULL, area) AS health_care_area,
       if(work_sector NOT LIKE 'Health%' AND work_sector NOT LIKE 'Social%', NULL, care_home) AS care_home_work
FROM (
    SELECT row_id, {_forward_fill("job_title")} AS job_title, {_forward_fill("job_role")} AS job_role,
           {_forward_fill("work_sector")} AS work_sector, {_forward_fill("health_care_area")} AS area,
           {_forward_fill("care_home_work")} AS care_home
    FROM survey_responses
)
"""

FILL_UNCHANGED_ANSWERS = f"""
WITH r AS (
    SELECT row_id, survey_version >= 2 AND job_changed IS DISTINCT FROM 'Yes' AS skipped,
           if(skipped, coalesce({_forward_fill("if(job_changed = 'Yes', row_id, NULL)")}, first_value(row_id) OVER ({HISTORY_WINDOW})),
              row_id) AS job_row,
           if(skipped, {_forward_fill("s.work_status")}, s.work_status) AS work_status,
           if(skipped, {_forward_fill("s.work_location")}, s.work_location) AS work_location,
           {_forward_fill("s.long_illness")} AS long_illness,
           if(s.long_illness IS NULL, {_forward_fill("s.illness_impact")}, s.illness_impact) AS illness_impact
    FROM survey_responses s
)
SELECT r.row_id, j.job_title, j.job_role, r.work_status, r.work_location, r.long_illness, r.illness_impact
FROM r JOIN survey_responses j ON j.row_id = job_row
"""

BACKFILL_WORK_STATUS = """
WITH filled AS (
    SELECT row_id, first_value(work_status IGNORE NULLS) OVER (
        PARTITION BY participant_id ORDER BY visit_datetime, row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS status
    FROM survey_responses r
    WHERE participant_id IS NOT NULL AND visit_datetime::DATE BETWEEN DATE '2020-09-01' AND DATE '2021-08-31'
      AND coalesce(work_status IN ('Student', 'Not working'), true)
      AND NOT EXISTS (
          FROM survey_responses o WHERE o.participant_id = r.participant_id AND o.work_location <> 'Not applicable'
      )
)
SELECT row_id, coalesce(r.work_status, status) AS work_status,
       r.work_status IS NULL AND status IS NOT NULL AS was_filled
FROM survey_responses r LEFT JOIN filled USING (row_id)
"""

FLAG_JOB_CHANGES = f"""
SELECT row_id, CASE WHEN job_changed = 'Yes'
    OR (job_title IS NOT NULL AND job_title IS DISTINCT FROM lag(job_title) OVER history)
    OR (job_role IS NOT NULL AND job_role IS DISTINCT FROM lag(job_role) OVER history)
    OR patient_contact IS DISTINCT FROM lag(patient_contact) OVER history THEN 'Yes' ELSE 'No' END AS job_changed
FROM survey_responses WINDOW history AS ({HISTORY_WINDOW})
"""

EVER_FLAGS = f"""
SELECT participant_id,
       {yes_no("avg((long_illness = 'Yes')::INT) >= 0.3")} AS ever_long_illness,
       {yes_no("avg((care_home_work = 'Yes')::INT) >= 0.3")} AS ever_care_home_worker,
       if(avg(CASE WHEN long_illness = 'Yes' AND illness_impact IN ('A little', 'A lot') THEN 1
                   WHEN long_illness IN ('Yes', 'No') AND coalesce(illness_impact = 'Not at all', true) THEN 0
              END) >= 0.3, 'Yes', 'No') AS ever_disabled,
       {yes_no("avg(if(patient_contact = 'Yes', 1, 0)) >= 0.2")} AS often_patient_facing
FROM survey_responses WHERE participant_id IS NOT NULL GROUP BY participant_id
"""

DERIVE_EXPOSURE_CATEGORIES = """
SELECT row_id,
       CASE WHEN work_sector <> 'Social care' THEN 'No'
            WHEN work_sector IS NOT NULL THEN if(care_home_work = 'Yes', 'Care home', 'Other') || facing
       END AS social_care,
       coalesce(health_care_area || facing, 'No') AS health_care,
       CASE WHEN (at_work AND elsewhere) OR ((at_work OR elsewhere) AND covered) THEN 'Both'
            WHEN at_work THEN 'Work only' WHEN elsewhere THEN 'Elsewhere only' WHEN covered THEN 'Already covered'
            WHEN covering_work IN ('Never', 'Not going') AND covering_enclosed IN ('Never', 'Not going') THEN 'No'
       END AS face_covering
FROM (
    SELECT *, if(patient_contact = 'Yes', ', facing', ', non-facing') AS facing,
           covering_work IN ('Sometimes', 'Always') AS at_work,
           covering_enclosed IN ('Sometimes', 'Always') AS elsewhere,
           'Already covered' IN (covering_work, covering_enclosed) AS covered
    FROM survey_responses
)
"""
