"""Reference SQL for the expected output of the laboratory jobs."""

from panelwright.plans.common_sql import HISTORY_WINDOW
from panelwright.plans.register_files_sql import LOAD_VACCINE_CAPTURE


def _join_lab_results(test_type: str, max_days: int, result_expr: str) -> str:
    return f"""(
        SELECT row_id, coalesce({test_type}_barcode, l.barcode) AS barcode, l.received_at::TIMESTAMP AS received_at,
               CASE WHEN samples_taken_datetime IS NOT NULL AND l.received_at IS NOT NULL THEN 'matched'
                    WHEN test_type IS NULL AND {test_type}_barcode IS NOT NULL
                     AND (file_date::DATE - completed_datetime::DATE >= 7 OR file_date::DATE - window_end >= 7)
                    THEN 'survey orphan'
                    WHEN row_id IS NULL
                     AND (SELECT max(file_date)::DATE FROM survey_responses) - l.received_at::DATE > {max_days}
                    THEN 'lab orphan' END AS match_type,
               if(l.received_at::DATE - samples_taken_datetime::DATE > {max_days}, 'test void', {result_expr}) AS result,
               if(samples_taken_datetime < arrayed_date AND NOT isnan(antibody_value), antibody_value, NULL) AS value
        FROM survey_responses FULL JOIN (FROM lab_results WHERE test_type = '{test_type}') l
          ON {test_type}_barcode = l.barcode
    )"""


_LINK_COLUMNS = """row_id, barcode, received_at, match_type, CASE match_type
    WHEN 'matched' THEN result WHEN 'survey orphan' THEN 'test failed' WHEN 'lab orphan' THEN 'test void'
END AS match_result"""

_ANTIBODY_LEVEL = """CASE WHEN isnan(antibody_value) THEN NULL
    WHEN antibody_value >= 180 THEN 'Positive for antibodies at a higher level'
    WHEN antibody_value >= 43 THEN 'Positive for antibodies'
    WHEN antibody_value >= 0 THEN 'Negative for antibodies' END"""

LINK_SWAB_RESULTS = (
    f"SELECT {_LINK_COLUMNS} FROM {_join_lab_results('swab', 21, 'swab_result')}"
)

LINK_BLOOD_RESULTS = f"SELECT {_LINK_COLUMNS}, value AS antibody_value FROM {_join_lab_results('blood', 28, _ANTIBODY_LEVEL)}"

LINK_IMMUNITY_HISTORY = f"""
WITH last_tests AS (
    SELECT barcode AS blood_barcode, received_at, antibody_value >= 43 AND NOT isnan(antibody_value) AS positive
    FROM lab_results WHERE test_type = 'blood'
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY received_at DESC NULLS LAST, positive DESC NULLS LAST) = 1
),
doses AS (
    SELECT participant_id, min(vaccine_date) FILTER (dose_number = 1) AS one,
           min(vaccine_date) FILTER (dose_number = 2) AS two
    FROM ({LOAD_VACCINE_CAPTURE}) GROUP BY participant_id
)
SELECT row_id,
       coalesce(bool_or(positive AND received_at::DATE - samples_taken_datetime::DATE <= 28)
                OVER ({HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS past_antibody_positive,
       one AS captured_dose_1_date, two AS captured_dose_2_date,
       list_sum([(one <= visit_datetime::DATE)::INT, (two <= visit_datetime::DATE)::INT])::INT
           AS captured_doses_at_visit
FROM survey_responses LEFT JOIN last_tests USING (blood_barcode) LEFT JOIN doses USING (participant_id)
"""

CHECK_SAMPLE_TRANSIT = """
WITH pairs AS (
    SELECT row_id, barcode, l.received_at::TIMESTAMP AS received_at,
           date_sub('second', samples_taken_datetime, l.received_at) / 3600 AS transit_hours,
           if(transit_hours < -24 OR transit_hours > 240, 1, NULL) AS out_of_range
    FROM survey_responses JOIN lab_results l ON swab_barcode = barcode WHERE test_type = 'swab'
)
SELECT *, if(out_of_range IS NULL AND count(*) OVER (PARTITION BY barcode, out_of_range) > 1, 1, NULL) AS ambiguous
FROM pairs
"""

COLLAPSE_NEAR_DUPLICATE_RESULTS = """
WITH l AS (SELECT * REPLACE (if(isnan(cq_value), NULL, cq_value) AS cq_value) FROM lab_results),
anchored AS (
    SELECT *, if(cq_value - min(cq_value) OVER (
        PARTITION BY barcode, test_type, lab_id, received_at, swab_result, arrayed_date, antibody_value
    ) >= 0.00001, row_number() OVER (), 0) AS apart
    FROM l
)
SELECT barcode, test_type, lab_id, received_at::TIMESTAMP AS received_at, swab_result, min(cq_value) AS cq_value,
       count(*) AS merged_rows
FROM anchored a
GROUP BY barcode, test_type, lab_id, a.received_at, swab_result, arrayed_date, antibody_value, a.cq_value IS NULL, apart
"""

RECENT_LAB_SAMPLES = """
FROM (
    SELECT row_id, unnest(['swab', 'blood']) AS test_type, unnest([swab_barcode, blood_barcode]) AS barcode,
           samples_taken_datetime::TIMESTAMP AS samples_taken_datetime,
           completed_datetime::TIMESTAMP AS completed_datetime
    FROM survey_responses
)
WHERE barcode IS NOT NULL AND completed_datetime > (SELECT max(file_date)::DATE - 7 FROM survey_responses)
"""
