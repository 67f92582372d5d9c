"""Reference SQL for the contact jobs."""

from panelwright.plans.common_sql import VISITS

DERIVE_CONTACT_SUMMARY = """
WITH r AS (
    SELECT *, known_contact_date < DATE '2019-11-17' AS k_early, suspected_contact_date < DATE '2019-11-17' AS s_early,
           if(k_early, NULL, known_contact_date) AS k_date, if(k_early, NULL, known_contact_type) AS k_type,
           if(s_early, NULL, suspected_contact_date) AS s_date, if(s_early, NULL, suspected_contact_type) AS s_type
    FROM survey_responses
)
SELECT row_id,
       if((known_contact = 'Yes' AND (k_date IS NOT NULL OR k_type IS NOT NULL))
          OR (suspected_contact = 'Yes' AND (s_date IS NOT NULL OR s_type IS NOT NULL)), 'Yes', 'No') AS any_contact,
       greatest(k_date, s_date) AS latest_date,
       CASE latest_date WHEN k_date THEN k_type WHEN s_date THEN s_type END AS contact_type,
       (visit_datetime::DATE - latest_date)::INT AS days_since,
       CASE WHEN days_since IS NULL THEN 6 WHEN days_since >= 91 THEN 5 WHEN days_since >= 61 THEN 4
            WHEN days_since >= 29 THEN 3 WHEN days_since >= 15 THEN 2 WHEN days_since >= 0 THEN 1 END AS days_group
FROM r
"""

LATEST_CONTACT_AS_OF = f"""
WITH contacts(person, contact_date, kind) AS (
    SELECT person, known_contact_date, known_contact_type FROM {VISITS}
    UNION ALL SELECT person, suspected_contact_date, suspected_contact_type FROM {VISITS}
)
SELECT row_id, if(contact_date IS NULL, 'No', 'Yes') AS had_contact, contact_date,
       if(kind IN ('Home', 'Outside'), kind, NULL) AS contact_type
FROM {VISITS} v LEFT JOIN contacts c ON c.person = v.person AND contact_date <= day
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY contact_date DESC, contact_type NULLS LAST) = 1
"""

CLUSTER_CONTACT_EVENTS = f"""
WITH RECURSIVE reports AS (
    SELECT person, row_id AS event_row_id, known_contact_date AS event_date, known_contact_type AS event_type,
           row_number() OVER (PARTITION BY person ORDER BY visit_datetime, row_id) AS turn
    FROM {VISITS} WHERE known_contact_date <= day
),
walk(person, turn, dates, is_event) AS (
    SELECT person, turn, [event_date], true FROM reports WHERE turn = 1
    UNION ALL
    SELECT person, turn, if(apart, list_append(dates, event_date), dates), apart
    FROM (
        SELECT r.*, dates, list_min(list_transform(dates, lambda d: abs(d - event_date))) > 7 AS apart
        FROM walk w JOIN reports r ON r.person = w.person AND r.turn = w.turn + 1
    )
),
events AS (FROM reports JOIN walk USING (person, turn) WHERE is_event)
SELECT row_id, if(event_date IS NULL, 'No', 'Yes') AS had_contact, event_date, event_type, event_row_id
FROM {VISITS} v LEFT JOIN events e ON e.person = v.person AND event_date <= day
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY event_date DESC) = 1
"""
