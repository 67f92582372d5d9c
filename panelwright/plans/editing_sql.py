"""Reference SQL for the editing jobs."""

from panelwright.plans.common_sql import alphanumeric, clean_kit_barcode, to_date


def _first_edits(dataset: str, column: str) -> str:
    return f"""(
        SELECT DISTINCT ON (record_id) record_id AS visit_id, correction_id, old_value, new_value FROM corrections
        WHERE dataset_name = '{dataset}' AND operation = 'edit' AND target_column = '{column}' ORDER BY correction_id
    )"""


def _apply_edit(column: str, edit_alias: str, cast_fn=str) -> str:
    return f"""CASE WHEN NOT extracted AND {edit_alias}.correction_id IS NOT NULL
                     AND {cast_fn(f"{edit_alias}.old_value")} IS NOT DISTINCT FROM r.{column}
                    THEN {cast_fn(f"{edit_alias}.new_value")} ELSE r.{column} END"""


_EDITED_COLUMNS = {
    "sex": _apply_edit("sex", "a"),
    "work_status": _apply_edit("work_status", "b"),
    "date_of_birth": _apply_edit("date_of_birth", "c", to_date),
    "swab_barcode": _apply_edit("swab_barcode", "d"),
}

EDIT_RECORDS = f"""
WITH r AS (
    SELECT *, EXISTS (
        FROM corrections WHERE dataset_name = 'responses' AND operation = 'extract' AND record_id = visit_id
    ) AS extracted FROM survey_responses
)
SELECT row_id, extracted, {", ".join(f"{value} AS {name}" for name, value in _EDITED_COLUMNS.items())},
       {" + ".join(f"({value} IS DISTINCT FROM r.{name})::INT" for name, value in _EDITED_COLUMNS.items())} AS cells_changed
FROM r LEFT JOIN {_first_edits("responses", "sex")} a USING (visit_id)
       LEFT JOIN {_first_edits("responses", "work_status")} b USING (visit_id)
       LEFT JOIN {_first_edits("responses", "date_of_birth")} c USING (visit_id)
       LEFT JOIN {_first_edits("responses", "swab_barcode")} d USING (visit_id)
"""

TRANSLATE_FREE_TEXT = f"""
SELECT row_id, visit_id,
       CASE WHEN r.job_title = a.old_value THEN a.new_value ELSE r.job_title END AS job_title,
       CASE WHEN r.job_role = b.old_value THEN b.new_value ELSE r.job_role END AS job_role,
       (r.job_title IS NOT NULL AND r.job_title IS DISTINCT FROM a.old_value)
       OR (r.job_role IS NOT NULL AND r.job_role IS DISTINCT FROM b.old_value) AS needs_translation
FROM survey_responses r LEFT JOIN {_first_edits("translations", "job_title")} a USING (visit_id)
                        LEFT JOIN {_first_edits("translations", "job_role")} b USING (visit_id)
WHERE form_language = 'Welsh' AND coalesce(r.job_title, r.job_role) IS NOT NULL
"""

FILTER_RESPONSES = """
SELECT row_id, participant_id, survey_version, visit_status, visit_datetime::TIMESTAMP AS visit_datetime
FROM survey_responses
WHERE survey_version IN (2, 3, 4) AND visit_status IN ('Completed', 'Partially Completed')
  AND coalesce(participant_id, '') NOT LIKE '%SMOKE%' AND source_file <> 'archive/responses_v4_20231001_060000.txt'
  AND coalesce(vaccine_date >= DATE '2020-12-01', true)
  AND (swab_barcode IS NOT NULL OR blood_barcode IS NOT NULL OR completed_datetime IS NOT NULL)
"""

APPLY_CONDITIONAL_EDITS = """
WITH r AS (
    SELECT * REPLACE (regexp_replace(replace(smokes, 'Hookah', 'Shisha'), '; *', ';', 'g') AS smokes),
           visit_datetime::TIMESTAMP AS at_time, coalesce(at_time >= DATE '2021-08-26', true) AS launched,
           CASE WHEN coalesce(symptom_fever, symptom_cough, symptom_smell, symptom_taste, symptom_fatigue,
                              symptom_headache) IS NOT NULL THEN 'No' END AS skipped
    FROM survey_responses
)
SELECT row_id, CASE WHEN sex IN ('Female', 'Male') THEN sex END AS sex, nullif(ethnicity, 'Would not say') AS ethnicity,
       CASE WHEN at_time > TIMESTAMP '2022-05-20 21:30:00' AND at_time < TIMESTAMP '2022-05-25 11:00:00'
            THEN 'Telephone' WHEN survey_version >= 3 THEN 'Online' ELSE 'Visit' END AS collection_mode,
       coalesce(symptom_fever, skipped) AS symptom_fever, coalesce(symptom_cough, skipped) AS symptom_cough,
       coalesce(symptom_smell, skipped) AS symptom_smell, coalesce(symptom_taste, skipped) AS symptom_taste,
       CASE WHEN launched THEN coalesce(symptom_fatigue, skipped) END AS symptom_fatigue,
       CASE WHEN launched THEN coalesce(symptom_headache, skipped) END AS symptom_headache,
       smokes,
       CASE WHEN smokes IS NULL OR smokes NOT LIKE '%;%' THEN smokes
            WHEN regexp_matches(smokes, 'Cigarettes|Cigars|Pipe') THEN 'Several with tobacco'
            ELSE 'Several other' END AS smokes_group,
       coalesce(at_time, samples_taken_datetime::TIMESTAMP) AS visit_datetime
FROM r
"""


def _clean_barcode(barcode: str) -> str:
    return f"CASE WHEN survey_version >= 3 THEN nullif({alphanumeric(barcode)}, '') ELSE {clean_kit_barcode(barcode)} END"


CLEAN_BARCODES = f"""
SELECT row_id, swab AS swab_barcode, blood AS blood_barcode,
       swab IS DISTINCT FROM r.swab_barcode AS swab_edited, blood IS DISTINCT FROM r.blood_barcode AS blood_edited
FROM (SELECT *, {_clean_barcode("swab_barcode")} AS swab, {_clean_barcode("blood_barcode")} AS blood FROM survey_responses) r
"""

EXPAND_MULTI_SELECT = """
WITH r AS (
    SELECT *, string_split(smokes, ';') AS habits,
           CASE WHEN had_covid = 'Yes' OR list_has_any(
               had_symptoms, ['Fever', 'Cough', 'Loss of smell', 'Loss of taste', 'Fatigue', 'Headache']
           ) THEN 'No' END AS unticked
    FROM survey_responses
)
SELECT row_id,
       if(list_contains(habits, 'Cigarettes'), 'Yes', NULL) AS smokes_cigarettes,
       if(list_contains(habits, 'Cigars'), 'Yes', NULL) AS smokes_cigars,
       if(list_contains(habits, 'Pipe'), 'Yes', NULL) AS smokes_pipe,
       if(list_contains(habits, 'Vape'), 'Yes', NULL) AS smokes_vape,
       if(list_contains(habits, 'Hookah'), 'Yes', NULL) AS smokes_hookah,
       if(list_contains(had_symptoms, 'Fever'), 'Yes', unticked) AS had_fever,
       if(list_contains(had_symptoms, 'Cough'), 'Yes', unticked) AS had_cough,
       if(list_contains(had_symptoms, 'Loss of smell'), 'Yes', unticked) AS had_smell,
       if(list_contains(had_symptoms, 'Loss of taste'), 'Yes', unticked) AS had_taste,
       if(list_contains(had_symptoms, 'Fatigue'), 'Yes', unticked) AS had_fatigue,
       if(list_contains(had_symptoms, 'Headache'), 'Yes', unticked) AS had_headache,
       concat_ws(';', if(symptom_fever = 'Yes', 'fever', NULL), if(symptom_cough = 'Yes', 'cough', NULL),
                 if(symptom_smell = 'Yes', 'smell', NULL), if(symptom_taste = 'Yes', 'taste', NULL),
                 if(symptom_fatigue = 'Yes', 'fatigue', NULL), if(symptom_headache = 'Yes', 'headache', NULL)
       ) AS current_symptoms
FROM r
"""

PIVOT_SYMPTOM_LISTS = """
SELECT 'ticked_' || lower(regexp_replace(entry, '[^A-Za-z0-9]+', '_', 'g')) AS column_name,
       count(DISTINCT row_id) AS yes_count, (SELECT count(*) FROM survey_responses) - count(DISTINCT row_id) AS no_count
FROM (SELECT row_id, unnest(had_symptoms) AS entry FROM survey_responses) WHERE entry IS NOT NULL GROUP BY 1
"""
