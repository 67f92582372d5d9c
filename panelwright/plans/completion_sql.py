"""Reference SQL for the completion reports."""

_FORMS = """(
    SELECT *, visit_datetime::DATE AS day FROM survey_responses
    WHERE completion_status IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
)"""

_DAILY_COUNTS = ", ".join(
    f"count(*) FILTER (counts AND day = window_start + {n - 1}) AS day_{n}"
    for n in range(1, 15)
)

COMPLETION_BY_WINDOW = f"""
WITH segments AS (
    SELECT 'all' AS segment, * FROM {_FORMS}
    UNION ALL SELECT 'submitted Welsh', * FROM {_FORMS} WHERE form_language = 'Welsh'
    UNION ALL SELECT 'preferred Welsh', * FROM {_FORMS}
    WHERE participant_id IN (SELECT participant_id FROM participants WHERE language_preference = 'Welsh')
)
SELECT segment, window_start, window_end, measure, {_DAILY_COUNTS}, count(*) FILTER (counts) AS total,
       count(participant_id) AS invited, total / nullif(invited, 0) AS total_rate
FROM (
    SELECT *, 'full' AS measure, completion_status = 'Completed' AS counts FROM segments
    UNION ALL SELECT *, 'partial', completion_status = 'Partially Completed' FROM segments
)
GROUP BY segment, window_start, window_end, measure
"""

COMPLETION_BY_PERIOD = f"""
WITH forms AS (
    SELECT *, anchor + 28 * floor((day - anchor) / 28)::INT AS period_start
    FROM (SELECT *, min(window_start) OVER () AS anchor FROM {_FORMS}) WHERE day IS NOT NULL
),
days AS (
    SELECT period_start, unnest(range(1, 29))::INT AS day_number, invited
    FROM (SELECT period_start, nullif(count(participant_id), 0) AS invited FROM forms GROUP BY ALL)
)
SELECT d.period_start, day_number, count(*) FILTER (completion_status = 'Completed') AS full_count,
       count(*) FILTER (completion_status = 'Partially Completed') AS partial_count,
       full_count / invited AS full_rate, partial_count / invited AS partial_rate
FROM days d LEFT JOIN forms ON day = d.period_start + day_number - 1
GROUP BY d.period_start, day_number, invited
"""
