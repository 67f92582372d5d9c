"""Reference SQL for the expected output of the questionnaire jobs."""

from panelwright.plans.common_sql import (
    FILE_DATE,
    HEADERS,
    alphanumeric,
    parse_iso_timestamp,
    clean_kit_barcode,
    label,
    recode_value,
    records,
    to_date,
    yes_no,
)


def _apply_corrections(dataset: str) -> str:
    """Build a subquery that applies a dataset's corrections. The third field is the record ID in all four layouts."""
    return f"""(
        WITH own AS (FROM corrections WHERE dataset_name = '{dataset}' AND record_id IS NOT NULL),
        first_edits AS (
            FROM own WHERE operation = 'edit'
            QUALIFY row_number() OVER (PARTITION BY record_id, target_column ORDER BY correction_id) = 1
        ),
        cells AS (
            SELECT file_path, line_no, f[3] AS id, unnest(f) AS cell, generate_subscripts(f, 1) AS i,
                   unnest(string_split('{HEADERS[dataset]}', ';')) AS heading
            FROM {records(dataset)}
        )
        SELECT file_path, line_no, list(
            CASE WHEN correction_id IS NOT NULL AND old_value IS NOT DISTINCT FROM cell THEN new_value ELSE cell END
            ORDER BY i) AS f
        FROM cells LEFT JOIN first_edits ON record_id = id AND target_column = heading
        WHERE id IS NULL OR id NOT IN (SELECT record_id FROM own WHERE operation = 'extract')
        GROUP BY file_path, line_no
    )"""


_VISIT_COLUMNS = f"""file_path, line_no, try_cast(f[1] AS BIGINT) AS household_id, f[2] AS participant_id, f[3] AS visit_id,
    {parse_iso_timestamp("f[4]")} AS visit_datetime"""

INGEST_SURVEY_V0 = f"""
SELECT {_VISIT_COLUMNS}, {to_date("f[5]", "%d/%m/%Y")} AS date_of_birth, 0 AS survey_version, coalesce(f[6], f[7]) AS sex,
       {recode_value("work_location", "f[8]")} AS work_location, {yes_no("f[9] IS NOT NULL")} AS swab_taken,
       {clean_kit_barcode("f[9]")} AS swab_barcode, {to_date("f[10]", "%d/%m/%Y")} AS onset_date,
       CASE WHEN onset_date < DATE '2019-11-17' THEN NULL ELSE f[11] END AS test_result
FROM {_apply_corrections("survey_v0")}
"""

INGEST_SURVEY_V1 = f"""
SELECT {_VISIT_COLUMNS}, {to_date("f[5]")} AS date_of_birth, 1 AS survey_version,
       {recode_value("work_status", "f[6]")} AS work_status, f[7] AS job_title,
       {yes_no("coalesce(f[7], f[8]) IS NOT NULL")} AS job_changed,
       CASE WHEN try_cast(f[9] AS DOUBLE) BETWEEN 0 AND 24 THEN try_cast(f[9] AS DOUBLE) END AS hours_with_others,
       upper(f[10]) AS travel_country
FROM {_apply_corrections("survey_v1")}
"""

INGEST_SURVEY_V2 = f"""
SELECT {_VISIT_COLUMNS}, {to_date("f[5]", "%d/%m/%Y %H:%M")} AS date_of_birth, 2 AS survey_version,
       {recode_value("work_status", "f[6]")} AS work_status, upper(f[7]) AS swab_barcode,
       CASE WHEN times > 7 THEN 7 ELSE times::INT END AS times_outside,
       CASE WHEN f[10] = 'Yes' THEN 'Self' WHEN f[11] = 'Yes' THEN 'Household' ELSE 'Nobody' END AS household_hospital
FROM (
    SELECT *, list_sum([{label("times", "f[8]")}::INT, {label("times", "f[9]")}::INT]) AS times
    FROM {_apply_corrections("survey_v2")}
)
"""

INGEST_DIGITAL_RESPONSES = f"""
WITH typed AS (
    SELECT *, {FILE_DATE} AS file_date, {parse_iso_timestamp("f[4]")} AS opens, {parse_iso_timestamp("f[5]")} AS closes,
           {parse_iso_timestamp("f[6]")} AS swab, {parse_iso_timestamp("f[7]")} AS blood, {parse_iso_timestamp("f[8]")} AS completed,
           {parse_iso_timestamp("f[9]")} AS received, upper(f[10][1]) || lower(f[10][2:]) AS status,
           opens - INTERVAL 4 DAY AS low, least(received, closes) AS high,
           CASE WHEN swab BETWEEN low AND high THEN 'swab_taken'
                WHEN blood BETWEEN low AND high THEN 'blood_taken'
                WHEN completed BETWEEN low AND high THEN 'completed'
                WHEN received IS NOT NULL THEN 'swab_received'
                WHEN opens IS NOT NULL THEN 'window_start' END AS visit_date_source
    FROM {_apply_corrections("survey_digital")}
)
SELECT file_path, line_no, f[2] AS participant_id, f[3] AS visit_id, 3 AS survey_version, file_date,
       CASE visit_date_source WHEN 'swab_taken' THEN swab WHEN 'blood_taken' THEN blood WHEN 'completed' THEN completed
            WHEN 'swab_received' THEN received - INTERVAL 2 DAY ELSE opens END AS visit_datetime,
       visit_date_source,
       CASE WHEN status = 'In progress' AND closes < file_date AND f[11] IS NOT NULL THEN 'Auto Completed'
            ELSE status END AS completion_status,
       CASE WHEN f[13] = 'No' AND f[14] IS NOT NULL THEN f[14] ELSE f[12] END AS swab_barcode
FROM typed
"""

UNION_SURVEY_VERSIONS = f"""
SELECT file_path, line_no, survey_version, participant_id, visit_id, visit_datetime, date_of_birth, sex, work_status,
       swab_barcode, completion_status
FROM (({INGEST_SURVEY_V0}) UNION ALL BY NAME ({INGEST_SURVEY_V1})
      UNION ALL BY NAME ({INGEST_SURVEY_V2}) UNION ALL BY NAME ({INGEST_DIGITAL_RESPONSES}))
"""

# The common table expressions ``forms`` and ``answers`` over all valid submission files.
FORMS_AND_ANSWERS = """
files AS (
    SELECT file_path, json_extract(CASE WHEN json_valid(line) THEN line END, '$[*]') AS forms
    FROM inbox_lines WHERE file_path LIKE 'submissions/%' AND line_no = 1
),
forms AS (
    SELECT *, form ->> '$.survey_metadata.participant_id' AS participant_id
    FROM (SELECT file_path, generate_subscripts(forms, 1)::INT AS form_no, unnest(forms) AS form FROM files)
),
answers AS (
    SELECT file_path, form_no, answer_no, participant_id,
           json_extract(form, '$.data.answer_codes[*]')[answer_no] ->> '$.code' AS code,
           CASE WHEN json_type(answer, '$.value') = 'ARRAY'
                THEN coalesce(array_to_string(json_extract_string(answer, '$.value[*]'), ';'), '')
                ELSE answer ->> '$.value' END AS answer_text
    FROM (SELECT *, generate_subscripts(json_extract(form, '$.data.answers[*]'), 1)::INT AS answer_no,
                 unnest(json_extract(form, '$.data.answers[*]')) AS answer FROM forms)
)"""

_LAST_ANSWERS = ", ".join(
    f"last(answer_text ORDER BY answer_no) FILTER (code = '{code}') AS {code}"
    for code in ("J1", "S1", "T1", "T2", "T3", "T4", "B1", "N1")
)

INGEST_JSON_SUBMISSIONS = rf"""
WITH {FORMS_AND_ANSWERS},
flat AS (
    SELECT file_path, participant_id, form ->> '$.survey_metadata.window_id' AS visit_id,
           {parse_iso_timestamp("form ->> '$.submitted_at'")} AS completed_datetime,
           {recode_value("language", "(form ->> '$.language')")} AS form_language,
           regexp_replace(J1, '[\r\n]', '', 'g') AS job_title, S1 AS symptoms,
           CASE WHEN try_cast(T2 AS INT) BETWEEN 1 AND 12 AND try_cast(T3 AS INT) BETWEEN 0 AND 59
                THEN {to_date("T1")} + to_hours(try_cast(T2 AS INT) % 12 + CASE WHEN T4 = 'PM' THEN 12 ELSE 0 END)
                     + to_minutes(try_cast(T3 AS INT)) END AS swab_taken_datetime,
           'SWT' || {alphanumeric("B1")} AS swab_barcode,
           CASE WHEN N1 = 'No' THEN 'Non-response' WHEN completed_datetime IS NOT NULL THEN 'Completed'
                ELSE 'Not Completed' END AS completion_status
    FROM forms LEFT JOIN (SELECT file_path, form_no, {_LAST_ANSWERS} FROM answers GROUP BY ALL)
         USING (file_path, form_no)
    WHERE coalesce((form ->> '$.data.feedback_count')::INT, 0) <= 0
      AND (form ->> '$.flushed') IS DISTINCT FROM 'true'
      AND NOT contains(coalesce(participant_id, ''), 'SMOKE')
)
SELECT min(file_path) AS file_path, * EXCLUDE (file_path) FROM flat GROUP BY ALL
"""
