"""Reference SQL for the expected output of the household jobs."""

from panelwright.plans.demographics_sql import with_age_columns

MULTIGENERATIONAL_HOUSEHOLDS = f"""
WITH member_days AS (
    FROM (SELECT DISTINCT household_id, visit_datetime::DATE AS day FROM survey_responses WHERE day IS NOT NULL)
    JOIN (SELECT DISTINCT household_id, participant_id FROM survey_responses) USING (household_id)
)
SELECT household_id, day AS visit_date, bool_or(age > 49) IS TRUE AS has_older,
       bool_or(age BETWEEN 17 AND 49 OR school_year >= 12) IS TRUE AS has_adult,
       bool_or(school_year <= 11) IS TRUE AS has_child,
       (has_older AND has_adult AND has_child)::INT AS multigenerational
FROM {with_age_columns("member_days")} GROUP BY household_id, day
"""

HOUSEHOLD_SIZES = """
WITH counted AS (
    SELECT household_id, count(DISTINCT participant_id) AS participant_count,
           coalesce(max(len(list_filter(absent_ages, lambda a: a > 0))), 0)::INT AS absent_count,
           coalesce(max(len(list_filter(non_consenting_ages, lambda a: a > 0))), 0)::INT AS non_consenting_count,
           coalesce(max(len(list_filter(infant_ages_months, lambda a: a BETWEEN 0 AND 24)))
                    FILTER (list_distinct(infant_ages_months) <> [0]), 0)::INT AS infant_count
    FROM survey_responses WHERE household_id IS NOT NULL GROUP BY household_id
)
SELECT *, participant_count + absent_count + non_consenting_count + infant_count AS people_count,
       if(people_count >= 5, '5+', people_count::VARCHAR) AS size_group
FROM counted
"""

NUMBER_HOUSEHOLDS = """
SELECT household_id, row_number() OVER (ORDER BY household_id) AS household_number
FROM survey_responses WHERE household_id IS NOT NULL GROUP BY household_id
"""
