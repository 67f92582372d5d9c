"""Reference SQL for the expected output of the laboratory file ingestion jobs."""

from panelwright.plans.common_sql import FILE_DATE, alphanumeric, records, to_date

INGEST_SWAB_RESULTS = f"""
SELECT file_path, line_no, f[1] AS barcode, f[2] AS result, try_strptime(f[3], '%Y-%m-%d %H:%M:%S UTC') AS tested_at,
       try_cast(f[5] AS DOUBLE) AS cq_value, f[6] AS void_reason,
       CASE WHEN f[4] = 'Positive' AND cq_value <= 0 AND f[2] = 'Positive' THEN 'Negative' ELSE f[4] END AS gene_result,
       {FILE_DATE} AS file_date
FROM {records("swab_results")}
"""

INGEST_BLOOD_RESULTS = f"""
SELECT file_path, line_no, f[1] AS barcode, f[2] AS plate_id, f[3] AS well_id, f[4] AS detection,
       try_cast(f[5] AS DOUBLE) AS antibody_value, {to_date("f[6]")} AS arrayed_date, {to_date("f[7]")} AS received_date
FROM {records("blood_results")}
WHERE file_path NOT IN (
    SELECT file_path FROM file_log WHERE outcome = 'error' OR (outcome = 'processed' AND currently_processed)
)
"""

INGEST_MULTIPLEX_RESULTS = f"""
SELECT file_path, line_no, f[1] AS plate_id, f[2] AS well_id, nullif({alphanumeric("f[3]")}, '') AS barcode,
       ct[1] AS flu_ct, ct[2] AS rsv_ct, ct[3] AS c19_ct,
       len(list_filter(ct, lambda x: x > 0))::INT AS targets_detected,
       list_sum(ct) / nullif(targets_detected, 0) AS mean_ct, list_min(ct) AS lowest_ct
FROM (
    SELECT *, list_transform(try_cast(f[4:6] AS DOUBLE[]), lambda x: CASE WHEN isfinite(x) THEN x END) AS ct
    FROM {records("multiplex_results")}
)
"""

RELOAD_HISTORICAL_BLOOD = f"""
SELECT file_path, run_id, dataset_name,
       CASE WHEN dataset_name = 'historical_blood' THEN false ELSE currently_processed END AS currently_processed,
       NULL::BIGINT AS file_row_count, NULL::BIGINT AS signal_count
FROM file_log WHERE outcome = 'processed'
UNION ALL
SELECT file_path, (SELECT coalesce(max(run_id), 0) + 1 FROM file_log), 'historical_blood', true, count(*),
       count(CASE WHEN signal = 0 AND f[3] = 'Insufficient sample' THEN NULL ELSE signal END)
FROM (SELECT *, try_cast(f[2] AS BIGINT) AS signal FROM {records("historical_blood")})
GROUP BY file_path
"""
