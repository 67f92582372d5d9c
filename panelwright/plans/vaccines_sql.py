"""Reference SQL for the expected output of the vaccination jobs."""

from panelwright.plans.common_sql import label, top_priority_matches
from panelwright.plans.register_files_sql import LOAD_VACCINE_CAPTURE

_TEXTS = "(SELECT DISTINCT upper(vaccine_type_other) AS text FROM survey_responses WHERE text IS NOT NULL)"

BUILD_VACCINE_TEXT_LOOKUP = f"""
SELECT text AS vaccine_text, list(label ORDER BY rule_id) FILTER (rule_id IS NOT NULL) AS labels
FROM {_TEXTS} LEFT JOIN {top_priority_matches("vaccine_text", _TEXTS)} USING (text) GROUP BY text
"""

RECODE_VACCINE_TYPES = f"""
WITH hits AS {top_priority_matches("vaccine_text", _TEXTS)}
SELECT row_id, r.vaccine_type AS vaccine_type_raw, vaccine_date, CASE WHEN r.vaccine_type = 'Other / specify' THEN (
    SELECT if(label = 'Early mRNA', 'Pfizer', label) FROM hits
    WHERE text = upper(vaccine_type_other) AND (label = 'Early mRNA' AND vaccine_date >= DATE '2021-01-31') IS NOT TRUE
    ORDER BY rule_id LIMIT 1
) ELSE r.vaccine_type END AS vaccine_type
FROM survey_responses r
"""

_RESPONSES = "(SELECT *, row_number() OVER (ORDER BY visit_datetime NULLS FIRST, row_id) AS turn FROM survey_responses)"
_CAPTURED_AND_RESPONSES = f"""(
    SELECT *, -row_number() OVER (ORDER BY file_path DESC, line_no DESC, dose_number DESC) AS turn
    FROM ({LOAD_VACCINE_CAPTURE}) UNION ALL BY NAME {_RESPONSES}
)"""
_MAIN_VACCINE_TYPES = "('Pfizer', 'AstraZeneca', 'Moderna')"


def _group_doses(source: str) -> str:
    return f"""(
        SELECT *,
               if(max(doses) OVER (PARTITION BY participant_id, dose_group ORDER BY turn) >= 3, 'Yes', 'No')
                   AS max_doses,
               min(doses) OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < 3 AS fewer_later,
               if(doses < 3 OR fewer_later OR coalesce(max(doses) OVER history, 0) < 3, 'Yes', 'No') AS poss_1_2
        FROM (
            SELECT *, (dense_rank() OVER (PARTITION BY participant_id ORDER BY span))::INT AS dose_group
            FROM (
                SELECT row_id, participant_id, vaccine_date, visit_datetime, turn,
                       coalesce(nullif(vaccine_type, 'Other / specify'), 'Don''t know type') AS vaccine_type,
                       {label("dose_count", "vaccine_doses")}::INT AS doses,
                       day(vaccine_date) IN (1, 15) AS default_date,
                       (vaccine_date - min(vaccine_date) OVER (PARTITION BY participant_id)) // 16 AS span
                FROM {source} WHERE participant_id IS NOT NULL AND vaccine_date >= DATE '2020-12-01'
            )
        )
        WINDOW history AS (PARTITION BY participant_id ORDER BY turn)
    )"""


def _deduplicate_doses(source: str) -> str:
    return f"""(
        SELECT *, poss_1_2 = 'No' AS late, CASE
            WHEN vaccine_type IN ('Pfizer', 'Moderna') AND (late OR doses IS NOT NULL) THEN 1
            WHEN vaccine_type = 'AstraZeneca' AND doses < 3 THEN 1
            WHEN vaccine_type = 'Bivalent' AND (late OR doses = 3) THEN if(late, 2, 3)
            WHEN vaccine_type = 'AstraZeneca' AND (late OR doses = 3) THEN if(late, 3, 2)
            WHEN NOT late AND max_doses = 'Yes' AND vaccine_type NOT IN ('Trial', 'Don''t know type') THEN 4
            ELSE 5 END AS order_number
        FROM {_group_doses(source)}
        WHERE (doses = 3 AND abs(visit_datetime::DATE - vaccine_date) > 331 AND fewer_later) IS NOT TRUE
        QUALIFY row_number() OVER (
            PARTITION BY participant_id, dose_group
            ORDER BY order_number, late OR vaccine_type NOT IN {_MAIN_VACCINE_TYPES}, default_date, turn
        ) = 1
    )"""


def _interval_score(gap_days: str, other_type: str) -> str:
    main_type_count = f"(vaccine_type IN {_MAIN_VACCINE_TYPES})::INT + ({other_type} IN {_MAIN_VACCINE_TYPES})::INT"
    both_main = f"{main_type_count} = 2"
    main_and_unknown = (
        f"{main_type_count} = 1 AND 'Don''t know type' IN (vaccine_type, {other_type})"
    )
    return f"""CASE
        WHEN {gap_days} BETWEEN -20 AND 90 AND {gap_days} <> 0 AND ({both_main} OR {main_and_unknown}) THEN if({both_main}, 1, 2)
        WHEN {gap_days} BETWEEN 29 AND 148 THEN CASE WHEN {both_main} THEN 5 WHEN {main_and_unknown} THEN 6 ELSE 7 END
        WHEN {gap_days} > 149 THEN 8 ELSE 9 END"""


GROUP_VACCINE_REPORTS = f"""
SELECT row_id, participant_id, vaccine_date, vaccine_type, doses, default_date, dose_group, max_doses, poss_1_2
FROM {_group_doses(_RESPONSES)}
"""

DEDUPLICATE_VACCINE_DOSES = f"""
SELECT participant_id, dose_group, row_id, vaccine_date, vaccine_type, order_number FROM {_deduplicate_doses(_RESPONSES)}
"""

_SCORED_DOSES = f"""(
    SELECT *, {_interval_score("gap_days", "first_type")} AS valid_order
    FROM (
        SELECT *, if(row_number() OVER history = 1, 'Yes', 'No') AS first_dose,
               (vaccine_date - first_value(vaccine_date) OVER history)::INT AS gap_days,
               first_value(vaccine_type) OVER history AS first_type
        FROM {_deduplicate_doses(_CAPTURED_AND_RESPONSES)} WINDOW history AS (PARTITION BY participant_id ORDER BY turn)
    )
)"""

TRANSFORM_VACCINE_DOSES = f"""
SELECT participant_id, dose_group, vaccine_date, vaccine_type, first_dose, gap_days, valid_order FROM {_SCORED_DOSES}
"""

RESCORE_VACCINE_DOSES = f"""
WITH doses AS (
    SELECT *, vaccine_date - gap_days AS first_date,
           CASE WHEN vaccine_type IN ('Pfizer', 'Trial', 'Don''t know type') THEN DATE '2020-12-08'
                WHEN vaccine_type = 'AstraZeneca' THEN DATE '2021-01-04' ELSE DATE '2021-04-15' END AS rollout
    FROM {_SCORED_DOSES}
),
second_doses AS (
    SELECT participant_id, vaccine_date AS second_date, vaccine_type AS second_type FROM doses
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY turn) = 2
)
SELECT participant_id, dose_group, vaccine_date, vaccine_type, valid_order,
       if(valid_order >= 7 AND doses < 3 AND abs(second_date - first_date) <= 60,
          least(valid_order, {_interval_score("(vaccine_date - second_date)", "second_type")}), valid_order)::DOUBLE
       + CASE WHEN vaccine_date < rollout THEN 0.25 WHEN first_date < rollout THEN 0.5 ELSE 0 END AS refined_order
FROM doses LEFT JOIN second_doses USING (participant_id)
"""
