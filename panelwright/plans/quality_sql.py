"""Reference SQL for the expected output of the validation jobs."""

from panelwright.plans.common_sql import age, is_listed


def with_validation_results(responses_table: str) -> str:
    """Build a subquery that deduplicates responses and adds ``duplicate_count``, ``failures`` and ``is_valid``."""
    return f"""(
        SELECT *, NOT list_has_any(failures, ['missing_key', 'repeated_visit_id']) AS is_valid
        FROM (
            SELECT *, list_filter([
                if(survey_version = 4 AND (completed_datetime < DATE '2023-04-11' OR completed_datetime > file_date),
                   'completed_range', NULL),
                if(survey_version = 4 AND (window_start < DATE '2023-04-11' OR window_start > window_end),
                   'window_range', NULL),
                if({age("date_of_birth", "visit_datetime::DATE")} NOT BETWEEN 2 AND 105, 'age_range', NULL),
                if(NOT {is_listed("code_sex", "sex")}, 'sex_category', NULL),
                if(NOT {is_listed("code_work_status", "work_status")}, 'work_status_category', NULL),
                if(household_id IS NULL OR participant_id IS NULL OR visit_id IS NULL
                   OR (survey_version >= 3 AND (window_start IS NULL OR window_end IS NULL)), 'missing_key', NULL),
                if(participant_id IS NOT NULL
                   AND count(completed_datetime) OVER (PARTITION BY participant_id, completed_datetime) > 1,
                   'repeated_completion', NULL),
                if(count(visit_id) OVER (PARTITION BY visit_id) > 1, 'repeated_visit_id', NULL),
                if(NOT starts_with(visit_id, participant_id), 'visit_id_prefix', NULL)
            ], lambda failure: failure IS NOT NULL) AS failures
            FROM (
                SELECT * EXCLUDE (row_id), min(row_id) AS row_id, count(*) AS duplicate_count
                FROM {responses_table} GROUP BY ALL
            )
        )
    )"""


VALIDATE_SURVEY_RESPONSES = f"SELECT row_id, duplicate_count, failures, is_valid FROM {with_validation_results('survey_responses')}"

VALIDATE_LAB_RESULTS = """
SELECT *, list_has_any(failures, ['missing', 'barcode_format']) AS rejected
FROM (
    SELECT barcode, test_type, l.received_at::TIMESTAMP AS received_at, list_filter([
        if(barcode IS NULL OR l.received_at IS NULL, 'missing', NULL),
        if(NOT regexp_full_match(barcode, '[A-Z]{3}[0-9]{8}'), 'barcode_format', NULL),
        if(swab_result NOT IN ('Positive', 'Negative', 'Void'), 'result_category', NULL),
        if(isnan(cq_value) OR (cq_value <> 0 AND cq_value NOT BETWEEN 15 AND 35), 'cq_range', NULL),
        if(isnan(antibody_value) OR antibody_value < 0, 'antibody_range', NULL),
        if(swab_result IN ('Negative', 'Void') AND cq_value IS NOT NULL, 'stray_reading', NULL),
        if(count(barcode) OVER (PARTITION BY barcode, test_type) > 1, 'repeated', NULL)
    ], lambda failure: failure IS NOT NULL) AS failures
    FROM lab_results l
)
"""

AUDIT_RESPONSE_CONSISTENCY = """
SELECT survey_version, count(*) AS responses, rule_name, count(*) FILTER (broken) AS failing,
       failing / responses AS failure_rate
FROM (
    SELECT survey_version,
           unnest(['visit_after_delivery', 'vaccination_incomplete', 'trip_denied_but_described',
                   'contact_denied_but_described']) AS rule_name,
           unnest([visit_datetime > file_date + INTERVAL 48 HOUR AND coalesce(swab_barcode, blood_barcode) IS NULL,
                   vaccine_date IS NOT NULL AND (vaccine_type IS NULL OR vaccine_doses IS NULL),
                   been_abroad = 'No' AND (travel_country IS NOT NULL OR return_date IS NOT NULL),
                   known_contact = 'No' AND (known_contact_date IS NOT NULL OR known_contact_type IS NOT NULL)
           ]) AS broken
    FROM survey_responses
)
GROUP BY survey_version, rule_name
"""
