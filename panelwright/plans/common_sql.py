"""Shared DuckDB SQL fragments for the reference queries. They assume the session time zone is UTC."""

from panelwright.config import load_config

PERSON_PARTITION = (
    "PARTITION BY participant_id, CASE WHEN participant_id IS NULL THEN row_id END"
)
HISTORY_WINDOW = f"{PERSON_PARTITION} ORDER BY visit_datetime NULLS FIRST, row_id"

# Responses with a ``person`` key (unique per row when participant_id is null) and the visit date as ``day``.
VISITS = """(
    SELECT *, coalesce('participant ' || participant_id, 'row ' || row_id) AS person, visit_datetime::DATE AS day
    FROM survey_responses
)"""

FILENAME_TIMESTAMP = r"""coalesce(
    try_strptime(regexp_extract(file_path, '_(\d{8})\.(csv|txt|json)$', 1), '%Y%m%d'),
    try_strptime(regexp_extract(file_path, '_(\d{8}_\d{6})\.(csv|txt|json)$', 1), '%Y%m%d_%H%M%S'),
    try_strptime(regexp_extract(file_path, '_(\d{4}-\d\d-\d\dT\d{6})\.(csv|txt|json)$', 1), '%Y-%m-%dT%H%M%S')
)"""
FILE_DATE = f"coalesce({FILENAME_TIMESTAMP}, TIMESTAMP '2022-10-03')"

# Every delimited line with its ``dataset`` and its parsed fields in the list ``f``.
SPLIT_LINES = r"""(
    SELECT *, split_part(file_path, '/', 1) AS dataset, list_transform(
        CASE WHEN file_path LIKE '%.txt'
             THEN regexp_extract_all('|' || line, '\|( *"(?:[^"]|"")*" *|[^|]*)', 1)
             ELSE regexp_extract_all(',' || line, ',( *"(?:[^"]|"")*" *|[^,]*)', 1) END,
        lambda x: nullif(CASE WHEN trim(x, ' ') LIKE '"%"' THEN replace(trim(x, ' ')[2:-2], '""', '"')
                              ELSE trim(x, ' ') END, '')
    ) AS f
    FROM inbox_lines WHERE file_path NOT LIKE 'submissions/%'
)"""

HEADERS = {
    "survey_v0": "Household ID;Participant ID;Visit ID;Visit Date/Time;DoB;Sex;Gender;Working Location;Swab Barcode;"
    "Onset Date;Test Result",
    "survey_v1": "household_id;Participant_id;Visit_ID;Visit_Date_Time;DoB;Working_Status;Job_Title;Sector;"
    "Hours_With_Others;Last_Country",
    "survey_v2": "household_id;Participant_id;Visit_ID;Visit_Date_Time;DoB;Working_Status;Swab_Barcode;Times_Shopping;"
    "Times_Socialising;Hospital_Self;Hospital_Household",
    "survey_digital": "household_id;participant_id;window_id;window_start;window_end;swab_taken;blood_taken;completed;"
    "swab_received;status;last_answer;barcode;barcode_correct;barcode_entered",
    "participant_extract": "participant_id;date_of_birth;ethnicity;language;Email;consent_1;consent_5;consent_16",
    "swab_results": "Sample;Result;Date Tested;CH1-Result;CH1-Cq;voidReason",
    "blood_results": "Serum Source ID;Plate Barcode;Well ID;Detection;Quantitation;Date Arrayed;Date Received",
    "multiplex_results": "Plate;Well;Sample Name;Flu Ct;RSV Ct;C19 Ct",
    "historical_blood": "sample_id;net_signal;interpretation;received_dt",
    "vaccine_capture": "participant_id;vaccine_date_1;vaccine_type_1;vaccine_date_2;vaccine_type_2",
}


def records(dataset: str) -> str:
    """Select the records from a dataset's well-formed files, with their fields in the list ``f``."""
    expected_header = f"string_split('{HEADERS[dataset]}', ';')"
    return f"""(
        SELECT file_path, line_no, f FROM {SPLIT_LINES}
        WHERE dataset = '{dataset}' AND (line_no = 1 OR (line_no > 1 AND length(line) > 2))
        QUALIFY line_no > 1
            AND bool_or(line_no = 1 AND f IS NOT DISTINCT FROM {expected_header}) OVER (PARTITION BY file_path)
            AND bool_and(len(f) = len({expected_header})) OVER (PARTITION BY file_path)
    )"""


def label(rule_set: str, value: str) -> str:
    """Look up a value's label in a value map, returning null if it is unmapped."""
    return f"(SELECT label FROM coding_rules WHERE rule_set = '{rule_set}' AND match_text = {value})"


def is_listed(rule_set: str, value: str) -> str:
    return f"({value} IN (SELECT match_text FROM coding_rules WHERE rule_set = '{rule_set}'))"


def recode_value(rule_set: str, value: str) -> str:
    """Recode a value using a value map, leaving unmapped values unchanged."""
    return f"CASE WHEN {is_listed(rule_set, value)} THEN {label(rule_set, value)} ELSE {value} END"


def patterns(rule_set: str) -> str:
    """Select a rule set's labelled patterns, falling back to the packaged defaults for missing labels."""
    defaults = ", ".join(
        f"('{label}', '{rule['match_text']}', nullif('{rule.get('unless_text', '')}', ''))"
        for label, rule in load_config(None, "default_patterns")[rule_set].items()
    )
    return f"""(
        WITH given AS (SELECT label, match_text, unless_text FROM coding_rules WHERE rule_set = '{rule_set}')
        FROM given WHERE label IS NOT NULL
        UNION ALL FROM (VALUES {defaults}) defaults(label, match_text, unless_text) ANTI JOIN given USING (label)
    )"""


def top_priority_matches(rule_set: str, text_query: str) -> str:
    """Select the highest-priority matching rules for each ``text`` in a query, including ties."""
    return f"""(
        SELECT text, rule_id, label
        FROM (SELECT DISTINCT text FROM {text_query}) JOIN (FROM coding_rules WHERE rule_set = '{rule_set}')
          ON regexp_matches(text, match_text) AND NOT coalesce(regexp_matches(text, unless_text), false)
        QUALIFY priority = max(priority) OVER (PARTITION BY text)
    )"""


def parse_iso_timestamp(text: str) -> str:
    return f"try_strptime({text}, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%gZ'])"


def to_date(text: str, pattern: str = "%Y-%m-%d") -> str:
    return f"try_strptime({text}, '{pattern}')::DATE"


def alphanumeric(text: str) -> str:
    return f"upper(regexp_replace({text}, '[^A-Za-z0-9]', '', 'g'))"


def clean_kit_barcode(text: str) -> str:
    """Normalise a home-visit barcode and correct common typos, returning null if it cannot be repaired."""
    return f"""(
        SELECT CASE WHEN prefix IN ('OKS', 'OKW', 'OKC', 'OKN') THEN prefix ELSE 'OKS' END
            || CASE WHEN digits[1] IN ('0', '2', '7') THEN digits[1] ELSE '0' END || digits[2:]
        FROM (SELECT {alphanumeric(text)} AS kept, regexp_extract(kept, '[0-9OI]{{0,8}}$') AS suffix,
                     translate(left(kept, length(kept) - length(suffix)), '0Q', 'OO') AS prefix,
                     lpad(translate(suffix, 'OI', '01'), 8, '0') AS digits)
        WHERE length(suffix) >= 4 AND replace(suffix, '0', '') <> ''
    )"""


def yes_no(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 'Yes' ELSE 'No' END"


def age(birth_date: str, as_of_date: str) -> str:
    return f"floor(({as_of_date} - {birth_date}) / 365.25)::INT"


def age_group_number(
    age_years: str, lower_bounds: str = "[2, 12, 17, 25, 35, 50, 70]"
) -> str:
    return f"nullif(len(list_filter({lower_bounds}, lambda start: start <= {age_years})), 0)::INT"
