"""Reference SQL for the expected output of the jobs that ingest supporting files."""

from panelwright.plans.common_sql import (
    SPLIT_LINES,
    FILENAME_TIMESTAMP,
    recode_value,
    records,
    to_date,
)

INGEST_PARTICIPANT_EXTRACT = f"""
SELECT f[1] AS participant_id, file_path, {to_date("f[2]")} AS date_of_birth,
       {recode_value("ethnicity", "f[3]")} AS ethnicity, {recode_value("language", "f[4]")} AS language_preference,
       CASE 1 WHEN try_cast(f[8] AS INT) THEN 16 WHEN try_cast(f[7] AS INT) THEN 5 WHEN try_cast(f[6] AS INT) THEN 1
            ELSE 0 END AS consent_visits,
       contains(f[5], ' ') OR len(string_split(f[5], '@')) <> 2 OR f[5] NOT LIKE '_%@%.%' AS bad_email
FROM {records("participant_extract")}
WHERE f[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY {FILENAME_TIMESTAMP} DESC NULLS LAST, file_path DESC, line_no DESC) = 1
"""

LOAD_VACCINE_CAPTURE = f"""
SELECT file_path, line_no, dose_number, f[1] AS participant_id,
       {to_date("f[2 * dose_number]", "%d-%m-%Y")} AS vaccine_date, f[2 * dose_number + 1] AS vaccine_type
FROM (SELECT *, unnest([1, 2]) AS dose_number FROM {records("vaccine_capture")})
"""

LOAD_FILES_WITHOUT_SCHEMA = f"""
WITH lines AS (FROM {SPLIT_LINES} WHERE dataset = 'kit_dispatch'),
headings AS (
    SELECT file_path, column_name, min(i) AS i
    FROM (SELECT file_path, unnest(f) AS column_name, generate_subscripts(f, 1) AS i FROM lines WHERE line_no = 1)
    WHERE column_name IS NOT NULL GROUP BY ALL
)
SELECT file_path, line_no, column_name, f[i] AS cell_value
FROM lines JOIN headings USING (file_path)
WHERE line_no > 1 AND length(line) > 2 AND f[i] IS NOT NULL
"""

NORMALISE_OCCUPATION_FILES = f"""
WITH lines AS (FROM {SPLIT_LINES} WHERE dataset = 'occupation_batches'),
headers AS (
    SELECT file_path, line_no AS header_line, list_transform(f, lambda h:
        CASE WHEN contains(h, 'title') THEN 'title'
             WHEN contains(h, 'role') OR contains(h, 'responsibilities') THEN 'role'
             WHEN contains(h, 'code') OR contains(h, 'SOC') THEN 'code' ELSE 'other' END) AS meanings
    FROM lines WHERE line_no BETWEEN 1 AND 100 AND list_count(f) >= 3
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_path)
)
SELECT file_path, line_no, f[list_position(meanings, 'title')] AS job_title,
       f[list_position(meanings, 'role')] AS job_role, f[list_position(meanings, 'code')] AS code
FROM lines JOIN headers USING (file_path)
WHERE list_has_all(meanings, ['title', 'role', 'code']) AND line_no > header_line AND len(f) = len(meanings)
"""
