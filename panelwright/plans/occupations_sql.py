"""Reference SQL for the expected output of the occupation jobs."""

from panelwright.plans.common_sql import patterns, top_priority_matches

RESOLVE_OCCUPATION_CODES = """
WITH o AS (SELECT upper(job_title) AS job_title, upper(job_role) AS job_role, code, origin FROM occupation_codes),
ruled AS (
    SELECT job_title, job_role,
           coalesce(max(code) FILTER (origin = 'resolution') OVER (PARTITION BY job_title, job_role), code) AS ruled
    FROM o QUALIFY origin = 'coder'
),
codes AS (
    SELECT DISTINCT job_title, job_role, if(regexp_full_match(ruled, '[0-9]+'), ruled, 'uncodeable') AS code FROM ruled
)
SELECT *, CASE
    WHEN job_title IS NULL THEN 'null job title'
    WHEN count(*) OVER job = 1 THEN 'kept'
    WHEN code = 'uncodeable' OR length(code) < max(length(nullif(code, 'uncodeable'))) OVER job
    THEN 'more specific code available'
    WHEN count(nullif(code, 'uncodeable')) OVER (PARTITION BY job_title, job_role, length(code)) > 1
    THEN 'ambiguous code' ELSE 'kept' END AS outcome
FROM codes WINDOW job AS (PARTITION BY job_title, job_role)
"""

ATTACH_OCCUPATION_CODES = f"""
SELECT row_id, coalesce(code, 'uncodeable') AS occupation_code,
       CASE WHEN r.job_title IS NULL AND r.job_role IS NULL THEN 'no text' WHEN code IS NULL THEN 'unmatched'
            ELSE 'matched' END AS match_status
FROM survey_responses r LEFT JOIN (FROM ({RESOLVE_OCCUPATION_CODES}) WHERE outcome = 'kept') k
  ON upper(r.job_title) = k.job_title AND upper(r.job_role) IS NOT DISTINCT FROM k.job_role
"""

BUILD_JOB_SECTOR_LOOKUP = f"""
WITH jobs AS (
    SELECT DISTINCT upper(r.job_title) AS job_title, upper(r.job_role) AS job_role,
           upper(concat_ws(' ', r.job_title, r.job_role)) AS text
    FROM survey_responses r WHERE coalesce(r.job_title, r.job_role) IS NOT NULL
),
hits AS (
    SELECT text, list(h.label ORDER BY h.rule_id) AS sectors, list(a.label) AS areas
    FROM {top_priority_matches("job_sector", "jobs")} h
    LEFT JOIN coding_rules a ON a.rule_set = 'job_area' AND a.match_text = h.label GROUP BY text
)
SELECT job_title, job_role, sectors, if(len(sectors) = 1, sectors[1], 'Don''t know') AS main_sector,
       CASE WHEN 'Other' IN areas THEN 'Other' WHEN 'Secondary' IN areas THEN 'Secondary'
            WHEN 'Primary' IN areas THEN 'Primary' END AS health_care_area,
       CASE WHEN health_care_area IS NOT NULL THEN NULL WHEN 'residential_care' IN sectors THEN 'Care home'
            WHEN 'social_work' IN sectors THEN 'Other' END AS social_care_area
FROM jobs LEFT JOIN hits USING (text)
"""

DERIVE_CARE_ROLES = f"""
WITH jobs AS (
    SELECT *, ARRAY(SELECT label FROM {patterns("job_contact")}
                    WHERE regexp_matches(concat_ws(' ', job_title, job_role), match_text)
                      AND regexp_matches(concat_ws(' ', job_title, job_role), unless_text) IS NOT TRUE) AS wording
    FROM ({BUILD_JOB_SECTOR_LOOKUP})
),
derived AS (
    SELECT row_id, social_care_area, if(sectors IS NULL, r.health_care_area, j.health_care_area) AS area,
           if(sectors IS NULL, care_home_work, if('residential_care' IN sectors, 'Yes', 'No')) AS care_home,
           CASE WHEN r.health_care_area = j.health_care_area AND patient_contact IS NOT NULL THEN patient_contact
                WHEN list_has_any(sectors, ['health_admin', 'domestic']) OR 'no_contact' IN wording THEN 'No'
                WHEN 'patient_facing' IN wording OR coalesce(j.health_care_area, social_care_area) NOT NULL THEN 'Yes'
                WHEN sectors IS NOT NULL THEN 'No' ELSE patient_contact END AS contact,
           if(contact = 'Yes', ', facing', ', non-facing') AS facing
    FROM survey_responses r LEFT JOIN jobs j
      ON upper(r.job_title) IS NOT DISTINCT FROM j.job_title AND upper(r.job_role) IS NOT DISTINCT FROM j.job_role
)
SELECT row_id, care_home AS care_home_work, contact AS patient_contact, coalesce(area || facing, 'No') AS health_care,
       coalesce(social_care_area || facing, 'No') AS social_care,
       if(area IS NULL, 'Not in health care', contact) AS patient_facing
FROM derived
"""
