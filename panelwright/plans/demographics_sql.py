"""Reference SQL for the demographic jobs that do not use random sampling."""

from panelwright.plans.common_sql import (
    PERSON_PARTITION,
    VISITS,
    age,
    label,
    recode_value,
)

BACKFILL_DEMOGRAPHICS = f"""
WITH newest AS (
    SELECT row_id, first_value(sex IGNORE NULLS) OVER newest_first AS sex,
           first_value(date_of_birth IGNORE NULLS) OVER newest_first AS date_of_birth,
           first_value(ethnicity IGNORE NULLS) OVER newest_first AS stated
    FROM survey_responses
    WINDOW newest_first AS ({PERSON_PARTITION} ORDER BY survey_version DESC, visit_datetime DESC NULLS LAST, row_id DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
worded AS (
    SELECT * EXCLUDE (stated), if(stated IS NULL, 'Other-Any', {recode_value("ethnicity", "stated")}) AS ethnicity
    FROM newest
)
SELECT *, CASE WHEN ethnic_group = 'White' THEN 'White' WHEN ethnic_group <> 'White' THEN 'Non-White' END
          AS ethnicity_white
FROM (SELECT *, {label("ethnic_group", "ethnicity")} AS ethnic_group FROM worded)
"""


def with_age_columns(relation: str) -> str:
    """Add ``country``, ``born``, ``age`` and ``school_year`` to a relation with ``participant_id`` and ``day``."""
    return f"""(
        SELECT r.*, country, p.date_of_birth AS born, {age("born", "day")} AS age,
               CASE WHEN country IN ('England', 'Wales') THEN '0901' WHEN country = 'Scotland' THEN '0301'
                    WHEN country = 'Northern Ireland' THEN '0702' END AS cut_off,
               year(day) - (strftime(day, '%m%d') < if(country = 'Scotland', '0815', '0901'))::INT
                   - (year(born) + 5 - (strftime(born, '%m%d') < cut_off)::INT) AS years_at_school,
               if(years_at_school BETWEEN 0 AND 13, years_at_school, NULL)::INT AS school_year
        FROM {relation} r LEFT JOIN participants p USING (participant_id)
    )"""


_ADULT_BANDS = """WHEN age >= 70 THEN '70+' WHEN age >= 50 THEN '50-69' WHEN age >= 35 THEN '35-49'
    WHEN age >= 25 THEN '25-34'"""

AGES_AND_SCHOOL_YEARS = f"""
SELECT row_id, age AS age_at_visit,
       (year(day) - year(born) - (strftime(day, '%m%d') < strftime(born, '%m%d'))::INT)::INT AS completed_years,
       CASE {_ADULT_BANDS} WHEN age >= 17 THEN '17-24' WHEN age >= 12 THEN '12-16' WHEN age >= 2 THEN '2-11' END
           AS age_group,
       school_year
FROM {with_age_columns(VISITS)}
"""


def _patient_facing_group(care_setting_condition: str) -> str:
    return f"""CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age <= 15 THEN '<=15y' WHEN age >= 75 THEN '>=75y'
                    WHEN patient_contact = 'Yes' AND ({care_setting_condition}) THEN 'Yes' ELSE 'No' END"""


DERIVE_ANALYSIS_GROUPS = f"""
SELECT row_id,
       CASE {_ADULT_BANDS}
            WHEN age BETWEEN 2 AND 12 AND coalesce(school_year, 0) <= 6 THEN '02-6SY'
            WHEN school_year BETWEEN 7 AND 11 OR (age BETWEEN 12 AND age_limit AND coalesce(school_year, 0) <= 6)
            THEN '07SY-11SY'
            WHEN age > age_limit AND coalesce(school_year, 12) >= 12 THEN '12SY-24' END AS age_group_school_year,
       {_patient_facing_group("health_care_area IS NOT NULL")} AS patient_facing_now,
       {_patient_facing_group("health_care_area IS NOT NULL OR work_sector = 'Social care'")} AS person_facing_now
FROM (
    SELECT *, CASE WHEN country IN ('England', 'Wales') THEN 15
                   WHEN country IN ('Scotland', 'Northern Ireland') THEN 14 END AS age_limit
    FROM {with_age_columns(VISITS)}
)
"""

DERIVE_REPORTING_BANDS = f"""
SELECT row_id,
       CASE WHEN age >= 70 THEN '70+' WHEN age >= 50 THEN '50-69' WHEN age >= 20 THEN '20-49'
            WHEN age >= 12 THEN '12-19' WHEN age >= 2 THEN '2-11' END AS age_group_broad,
       CASE WHEN age >= 70 THEN '70+' WHEN age >= 50 THEN '50-69' WHEN age >= 16 THEN '16-49' END AS age_group_adult,
       CASE WHEN age >= 90 THEN '90+' WHEN age >= 5 THEN (age // 5 * 5) || '-' || (age // 5 * 5 + 4)
            WHEN age >= 2 THEN '2-4' END AS age_group_five_years,
       if(country IN ('England', 'Wales'), school_year, NULL) AS school_year_england_wales,
       if(country = 'Scotland', school_year, NULL) AS school_year_scotland,
       if(country = 'Northern Ireland', school_year, NULL) AS school_year_northern_ireland,
       if(work_status IN ('Self-employed', 'Furloughed'), 'Employed', coalesce(work_status, 'Unknown'))
           AS work_status_group
FROM {with_age_columns(VISITS)}
"""
