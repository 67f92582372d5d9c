"""Reference SQL for the expected output of the infection jobs."""

from panelwright.plans.common_sql import HISTORY_WINDOW, VISITS

SHIFT_IMPLAUSIBLE_DATES = f"""
WITH r AS (
    SELECT row_id, day, onset_date AS given,
           try_cast(year(day) || strftime(given, '-%m-%d') AS DATE) AS this_year,
           if(month(given) >= 8, try_cast(strftime(given, '2019-%m-%d') AS DATE), NULL) AS in_2019,
           CASE WHEN given > day
                THEN [(given - INTERVAL 1 MONTH)::DATE,
                      if(year(given) >= 2021, (given - INTERVAL 12 MONTH)::DATE, NULL),
                      this_year, in_2019]
                WHEN given < DATE '2019-11-17' THEN [this_year, in_2019, (given + INTERVAL 1 MONTH)::DATE]
           END AS candidates
    FROM {VISITS}
)
SELECT row_id, coalesce(list_filter(candidates, lambda d: d <= day)[1], given) AS onset_date,
       onset_date IS DISTINCT FROM given AS was_shifted
FROM r
"""


def _repair_date(column: str, min_date: str) -> str:
    return f"""(
        SELECT d FROM (SELECT coalesce((
            SELECT max(o.{column}) FROM survey_responses o
            WHERE o.participant_id = r.participant_id AND r.{column} > r.visit_datetime
              AND o.{column} <= o.visit_datetime AND o.{column} < r.visit_datetime
              AND strftime(o.{column}, '%m%d') = strftime(r.{column}, '%m%d')
        ), r.{column}) AS d) WHERE d < r.visit_datetime AND d > DATE '{min_date}'
    ) AS {column}"""


REPAIR_DATES_FROM_HISTORY = f"""
SELECT row_id, {_repair_date("onset_date", "2019-11-17")}, {_repair_date("known_contact_date", "2019-08-01")},
       {_repair_date("return_date", "2021-04-01")}
FROM survey_responses r
"""

RECONCILE_INFECTION_ANSWERS = """
WITH s0 AS (
    SELECT *, coalesce(list_count(had_symptoms), 0) > 0 AS symptoms, symptoms OR onset_date IS NOT NULL AS evidence
    FROM survey_responses
),
s2 AS (
    SELECT * REPLACE (if(evidence, 'Yes', had_covid) AS had_covid,
                      if(evidence, other_test_result, nullif(other_test_result, 'Negative')) AS other_test_result)
    FROM s0
),
s3 AS (
    SELECT * REPLACE (if(other_test_result IS NOT NULL
                         AND (evidence OR (admitted = 'Yes' AND contacted_doctor = 'Yes')),
                         'Yes', other_test) AS other_test) FROM s2
),
judged AS (
    SELECT *, (symptoms OR other_test_result = 'Positive' OR 'Yes' IN (contacted_doctor, other_test)) IS NOT TRUE
              AS unsupported,
           unsupported AND ('Yes' IN (had_covid, admitted)) IS NOT TRUE AS blanked,
           unsupported AND admitted = 'Yes' AS denied
    FROM s3
)
SELECT row_id, if(denied, 'No', had_covid) AS had_covid, other_test, other_test_result,
       if(blanked, NULL, contacted_doctor) AS contacted_doctor,
       CASE WHEN blanked THEN NULL WHEN denied THEN 'No' ELSE admitted END AS admitted
FROM judged
"""

DERIVE_SYMPTOM_FLAGS = f"""
WITH r AS (
    SELECT *,
           [symptom_fever, symptom_cough, symptom_smell, symptom_taste, symptom_fatigue, symptom_headache] AS answers,
           len(list_filter(answers, lambda a: a = 'Yes'))::INT AS symptom_count,
           if(symptom_count > 0 OR think_have_covid = 'Yes', 'Yes', 'No') AS any_symptom,
           if(list_contains(answers[:4], 'Yes'), 'Yes', 'No') AS core_symptom,
           (visit_datetime::DATE - onset_date)::INT AS n
    FROM survey_responses
)
SELECT row_id, symptom_count, any_symptom, core_symptom, max(any_symptom) OVER around AS any_around_visit,
       max(core_symptom) OVER around AS core_around_visit, n AS days_since_onset,
       CASE WHEN n > 90 THEN '91+' WHEN n > 60 THEN '61-90' WHEN n > 28 THEN '29-60' WHEN n > 14 THEN '15-28'
            WHEN n >= 0 THEN '0-14' WHEN n IS NULL AND had_covid = 'Yes' THEN 'Date not given' END AS onset_group
FROM r WINDOW around AS ({HISTORY_WINDOW} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
"""

LATEST_INFECTION_AS_OF = f"""
SELECT v.row_id, if(o.row_id IS NULL, 'No', 'Yes') AS had_covid, o.onset_date, o.row_id AS source_row_id,
       o.other_test_result, o.contacted_doctor, o.admitted
FROM {VISITS} v LEFT JOIN {VISITS} o ON o.person = v.person AND o.onset_date <= v.day
QUALIFY row_number() OVER (PARTITION BY v.row_id ORDER BY o.onset_date DESC, o.row_id) = 1
"""

FUZZY_FILL_ONSET_DATE = """
WITH best AS (
    SELECT r.row_id, o.onset_date, o.row_id AS source_row_id,
           (r.other_test IS NOT DISTINCT FROM o.other_test)::INT
           + (r.other_test_result IS NOT DISTINCT FROM o.other_test_result)::INT
           + (r.contacted_doctor IS NOT DISTINCT FROM o.contacted_doctor)::INT
           + (r.admitted IS NOT DISTINCT FROM o.admitted)::INT
           + (r.had_symptoms IS NOT DISTINCT FROM o.had_symptoms)::INT AS match_score
    FROM survey_responses r JOIN survey_responses o USING (participant_id)
    WHERE r.had_covid = 'Yes' AND r.onset_date IS NULL AND o.onset_date <= r.visit_datetime::DATE AND match_score >= 4
    QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY match_score DESC, o.row_id) = 1
)
SELECT row_id, coalesce(best.onset_date, r.onset_date) AS onset_date, source_row_id, match_score
FROM survey_responses r LEFT JOIN best USING (row_id)
"""
