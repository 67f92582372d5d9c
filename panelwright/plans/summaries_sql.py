"""Reference SQL for the expected output of the exact summary jobs."""

from panelwright.plans.quality_sql import with_validation_results

RUN_REPORT = f"""
WITH v AS {with_validation_results("survey_responses")}
SELECT 'totals' AS section, 'valid' AS item, count(*) AS row_count FROM v WHERE is_valid
UNION ALL SELECT 'totals', 'invalid', count(*) FROM v WHERE NOT is_valid
UNION ALL SELECT 'totals', 'uncoded_vaccines', count(*) FROM v WHERE is_valid AND vaccine_type = 'Don''t know type'
UNION ALL SELECT 'totals', 'lab_results', count(*) FROM lab_results
UNION ALL SELECT 'totals', 'error_files', count(*) FROM file_log
          WHERE outcome = 'error' AND run_id = (SELECT max(run_id) FROM file_log)
UNION ALL SELECT 'files', source_file, count(*) FROM survey_responses GROUP BY source_file
UNION ALL SELECT 'duplicates', visit_id, duplicate_count FROM v WHERE is_valid AND duplicate_count > 1
"""

AGGREGATE_BY_GROUP = """
SELECT test_type, lab_id, date_trunc('month', received_at)::DATE AS received_month, count(*) AS test_count,
       count(DISTINCT barcode) AS barcode_count, count(*) FILTER (swab_result = 'Positive') AS positive_count,
       max(received_at)::TIMESTAMP AS last_received, avg(cq_value) FILTER (NOT isnan(cq_value)) AS mean_cq,
       max(antibody_value) FILTER (NOT isnan(antibody_value)) AS max_antibody
FROM lab_results GROUP BY ALL
"""

AGGREGATE_OVER_WINDOW = """
SELECT row_id, count(*) OVER so_far AS visits_so_far, count(swab_barcode) OVER so_far AS swabs_so_far,
       max(onset_date) OVER so_far AS latest_onset_so_far, count(*) OVER whole AS household_rows,
       count(DISTINCT participant_id) OVER whole AS household_participants
FROM survey_responses
WINDOW whole AS (PARTITION BY household_id), so_far AS (PARTITION BY household_id ORDER BY visit_datetime NULLS FIRST)
"""
