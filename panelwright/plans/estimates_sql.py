"""Reference SQL for the estimation jobs that have a closed form."""

from panelwright.plans.common_sql import age, age_group_number
from panelwright.plans.design_weights_sql import SWAB_DESIGN_WEIGHTS

_PEOPLE = """(
    SELECT area_code, region_code, vintage, cell[1] AS sex, cell[2:]::INT AS age, people::DOUBLE AS people
    FROM (UNPIVOT population_projections ON COLUMNS('^[mf][0-9]+$') INTO NAME cell VALUE people)
)"""

POPULATION_TOTALS = f"""
SELECT area_code, sex, age, c.region_code, (3 * p.people + 9 * c.people) / 12 AS population,
       {age_group_number("age")} AS swab_age_group,
       {age_group_number("age", "[16, 25, 35, 50, 70]")} AS antibody_age_group
FROM (FROM {_PEOPLE} WHERE vintage = 'current') c
LEFT JOIN (FROM {_PEOPLE} WHERE vintage = 'previous') p USING (area_code, sex, age)
"""

CALIBRATE_WEIGHTS = f"""
WITH RECURSIVE people AS (
    SELECT region_code, if(sex = 'm', 'Male', 'Female') || {age_group_number("age")} AS kind, people
    FROM {_PEOPLE} WHERE vintage = 'current' AND age >= 2
),
started AS (
    SELECT participant_id, p.region_code, sex || {age_group_number(age("date_of_birth", "DATE '2022-03-01'"))} AS kind,
           if(previous_swab_weight > 0 AND isfinite(previous_swab_weight), previous_swab_weight, 1) AS start_weight
    FROM participants p LEFT JOIN household_samples USING (household_id) WHERE sex IN ('Male', 'Female')
),
raked AS (
    SELECT *, 0 AS step, start_weight AS weight FROM started
    JOIN (SELECT kind, sum(people) AS kind_target FROM people GROUP BY ALL) USING (kind)
    JOIN (SELECT region_code, sum(people) AS region_target FROM people GROUP BY ALL) USING (region_code)
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, weight * coalesce(if(step % 2 = 0,
        kind_target / nullif(sum(weight) OVER (PARTITION BY kind), 0),
        region_target / nullif(sum(weight) OVER (PARTITION BY region_code), 0)), 1) AS weight)
    FROM raked WHERE step < 40
)
SELECT participant_id, start_weight, weight FROM raked WHERE step = 40
"""

WEIGHTED_POSITIVITY = f"""
WITH tests AS (
    SELECT barcode AS swab_barcode, max(swab_result) = 'Positive' AS positive
    FROM lab_results WHERE test_type = 'swab' AND swab_result IN ('Positive', 'Negative') GROUP BY barcode
)
SELECT region_code, date_trunc('month', visit_datetime)::DATE AS visit_month, count(*) AS tests,
       count(*) FILTER (positive) AS positives, sum(if(positive, swab_weight, 0)) / sum(swab_weight) AS weighted_rate
FROM (FROM survey_responses QUALIFY row_id = min(row_id) OVER (PARTITION BY swab_barcode))
JOIN tests USING (swab_barcode) JOIN ({SWAB_DESIGN_WEIGHTS}) USING (household_id)
JOIN household_samples USING (household_id)
WHERE visit_datetime IS NOT NULL AND swab_weight > 0 GROUP BY ALL
"""
