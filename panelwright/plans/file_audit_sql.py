"""Reference SQL for the expected output of the landing folder audit jobs."""

from panelwright.plans.common_sql import HEADERS, SPLIT_LINES, FILENAME_TIMESTAMP

SELECT_INPUT_FILES = f"""
WITH decided AS (
    SELECT file_path, split_part(file_path, '/', 1) AS dataset, {FILENAME_TIMESTAMP}::DATE AS upload_date,
           CASE WHEN upload_date IS NULL THEN 'undated'
                WHEN upload_date NOT BETWEEN DATE '2020-06-01' AND DATE '2023-08-31' THEN 'out_of_range'
                WHEN file_path IN (SELECT file_path FROM file_log WHERE outcome = 'error') THEN 'errored'
                WHEN file_path IN (SELECT file_path FROM file_log WHERE outcome = 'processed' AND currently_processed)
                THEN 'processed' ELSE 'selected' END AS decision
    FROM (SELECT DISTINCT file_path FROM inbox_lines)
)
SELECT *, decision = 'selected' AND row_number() OVER (
    PARTITION BY dataset, decision IN ('processed', 'selected') ORDER BY upload_date DESC, file_path DESC
) = 1 AS latest_only_pick
FROM decided
"""

_LAYOUTS = ", ".join(
    f"('{dataset}', string_split('{header}', ';'))"
    for dataset, header in HEADERS.items()
)

VALIDATE_INPUT_FILES = f"""
WITH lines AS (FROM {SPLIT_LINES} JOIN (VALUES {_LAYOUTS}) layouts(dataset, headings) USING (dataset)),
files AS (
    SELECT file_path, dataset, bool_or(header IS NOT DISTINCT FROM headings) AS header_ok,
           count(*) FILTER (line_no > 1 AND length(line) > 2) AS record_count,
           count(*) FILTER (line_no > 1 AND length(line) > 2 AND len(f) IS DISTINCT FROM len(header)) AS bad_records
    FROM lines LEFT JOIN (SELECT file_path, f AS header FROM lines WHERE line_no = 1) USING (file_path)
    GROUP BY ALL
)
SELECT *, header_ok AND bad_records = 0 AS is_valid FROM files
"""

RECONCILE_PROCESSED_FILES = """
WITH logged AS (SELECT file_path, max(logged_at) AS at_time FROM file_log WHERE outcome = 'processed' GROUP BY ALL),
present AS (SELECT file_path, count(*) AS n FROM inbox_lines GROUP BY ALL)
SELECT file_path, split_part(file_path, '/', 1) AS folder,
       CASE WHEN n IS NULL THEN 'vanished' WHEN at_time IS NULL THEN 'unprocessed' ELSE 'processed' END AS status,
       at_time::TIMESTAMP AS last_processed_at, coalesce(n, 0) AS line_count
FROM logged FULL JOIN present USING (file_path)
WHERE folder IN (SELECT split_part(file_path, '/', 1) FROM logged)
"""
