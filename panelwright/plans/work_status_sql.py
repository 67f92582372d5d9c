"""Plain SQL definitions of the results of the work status correction jobs."""

from panelwright.plans.common_sql import VISITS, age, patterns
from panelwright.plans.demographics_sql import with_age_columns

_HINTS_CTE = f"""hinted AS (
    SELECT row_id, list(label) AS labels
    FROM (FROM survey_responses WHERE coalesce(job_title, job_role) IS NOT NULL)
    JOIN {patterns("work_hint")}
      ON (regexp_matches(upper(job_title), match_text) OR regexp_matches(upper(job_role), match_text))
     AND (regexp_matches(upper(job_title), unless_text) OR regexp_matches(upper(job_role), unless_text)) IS NOT TRUE
    GROUP BY row_id
)"""

RECLASSIFY_WORK_STATUS = f"""
WITH {_HINTS_CTE},
s0 AS (
    SELECT row_id, r.work_status AS status, work_location AS place, coalesce(labels, []) AS hints,
           {age("p.date_of_birth", "visit_datetime::DATE")} AS age
    FROM survey_responses r LEFT JOIN participants p USING (participant_id) LEFT JOIN hinted USING (row_id)
),
s1 AS (
    SELECT * REPLACE (CASE WHEN status IN ('Furloughed', 'Not working', 'Student') OR age < 16 THEN place
                           WHEN 'home' IN hints THEN coalesce(place, 'Home') ELSE place END AS place) FROM s0
),
s2 AS (
    SELECT * REPLACE (if('self_employed' IN hints AND coalesce(status = 'Employed', true), 'Self-employed', status)
                      AS status) FROM s1
),
s3 AS (
    SELECT * REPLACE (if(age BETWEEN 5 AND 15
                         OR ('university' IN hints AND (age BETWEEN 17 AND 21 OR (idle AND age >= 17)))
                         OR ('college' IN hints AND (age IN (17, 18) OR (idle AND age >= 16))), 'Student', status)
                      AS status)
    FROM (SELECT *, coalesce(status IN ('Furloughed', 'Not working'), true) AS idle FROM s2)
),
s4 AS (SELECT * REPLACE (if('retired' IN hints, 'Not working', status) AS status) FROM s3),
s5 AS (
    SELECT * REPLACE (if('not_working' IN hints AND 'home' NOT IN hints AND status IN ('Employed', 'Self-employed'),
                         'Not working', status) AS status) FROM s4
),
s6 AS (
    SELECT * REPLACE (if('furlough' IN hints AND status IN ('Employed', 'Self-employed', 'Not working'),
                         'Furloughed', status) AS status) FROM s5
)
SELECT row_id, status AS work_status, if(status = 'Student' OR age < 16, 'Not applicable', place) AS work_location
FROM s6
"""


def _build_status_detail_query(visits_sql: str) -> str:
    return f"""
WITH {_HINTS_CTE},
facts AS (
    SELECT *, coalesce(labels, []) AS hints, coalesce(work_status IN ('Furloughed', 'Not working'), true) AS idle,
           CASE WHEN work_status = 'Self-employed' THEN 'Self-employed'
                WHEN work_status IN ('Employed', 'Furloughed')
                THEN if('self_employed' IN hints, 'Self-employed', 'Employed') END AS job,
           work_status = 'Furloughed' OR 'furlough' IN hints OR ('not_working' IN hints AND 'home' NOT IN hints) AS away
    FROM {with_age_columns(visits_sql)} LEFT JOIN hinted USING (row_id)
)
SELECT row_id,
       CASE WHEN 'retired' IN hints OR (age > 75 AND coalesce(work_status, job_title, job_role) IS NULL) THEN 'Retired'
            WHEN list_has_any(hints, ['childcare', 'school']) AND age <= 5 AND school_year IS NULL THEN 'In child care'
            WHEN 'university' IN hints AND age BETWEEN 19 AND 21 THEN 'At university'
            WHEN 'college' IN hints AND (age IN (17, 18) OR (idle AND age >= 16)) THEN 'At college'
            WHEN 'university' IN hints AND idle AND age >= 17 THEN 'At university'
            WHEN age BETWEEN 5 AND 15 OR ('school' IN hints AND school_year IS NOT NULL) THEN 'At school'
            WHEN job IS NOT NULL THEN job || if(away, ', not working', ', working')
            WHEN work_status = 'Not working' AND 'furlough' IN hints THEN 'Employed, not working'
            ELSE work_status END AS status_detail,
       if(status_detail = 'Student' OR status_detail LIKE 'At %', 'In full-time education', status_detail)
           AS status_summary
FROM facts
"""


DETAIL_WORK_STATUS = _build_status_detail_query(VISITS)

_CORRECTED = f"(SELECT v.* REPLACE (c.work_status AS work_status) FROM {VISITS} v JOIN corrected c USING (row_id))"

RECONCILE_WORK_STATUS = f"""
WITH corrected AS ({RECLASSIFY_WORK_STATUS}),
settled AS (
    SELECT *, CASE WHEN status_detail LIKE '%, working' THEN split_part(status_detail, ',', 1)
                   WHEN status_detail LIKE '%, not working' THEN 'Furloughed'
                   WHEN status_detail = 'Retired' THEN 'Not working'
                   WHEN status_summary IN ('In full-time education', 'In child care') THEN 'Student'
                   ELSE status_detail END AS status
    FROM ({_build_status_detail_query(_CORRECTED)})
)
SELECT row_id, status AS work_status, status_detail, status_summary,
       CASE WHEN status = 'Student' THEN 'Not applicable'
            WHEN status IN ('Furloughed', 'Not working')
             AND (c.work_location IS NULL OR coalesce(job_title, job_role) IS NULL) THEN 'Not applicable'
            ELSE c.work_location END AS work_location
FROM settled JOIN corrected c USING (row_id) JOIN survey_responses USING (row_id)
"""
