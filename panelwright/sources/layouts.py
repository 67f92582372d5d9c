"""File layout definitions for each source dataset."""

from functools import partial

from panelwright.functions.parsing import (
    parse_date,
    parse_double,
    parse_int,
    parse_iso_time,
    parse_long,
    parse_time,
)
from panelwright.sources.delimited import Field, Layout, FlexibleLayout


def _date_parser(pattern: str):
    return partial(parse_date, pattern=pattern)


SURVEY_V0 = Layout(
    "survey_v0",
    (
        Field("Household ID", "household_id", parse_long),
        Field("Participant ID", "participant_id"),
        Field("Visit ID", "visit_id"),
        Field("Visit Date/Time", "visit_datetime", parse_iso_time),
        Field("DoB", "date_of_birth", _date_parser("dd/MM/yyyy")),
        Field("Sex", "sex"),
        Field("Gender", "gender"),
        Field("Working Location", "work_location"),
        Field("Swab Barcode", "swab_barcode"),
        Field("Onset Date", "onset_date", _date_parser("dd/MM/yyyy")),
        Field("Test Result", "test_result"),
    ),
)

SURVEY_V1 = Layout(
    "survey_v1",
    (
        Field("household_id", "household_id", parse_long),
        Field("Participant_id", "participant_id"),
        Field("Visit_ID", "visit_id"),
        Field("Visit_Date_Time", "visit_datetime", parse_iso_time),
        Field("DoB", "date_of_birth", parse_date),
        Field("Working_Status", "work_status"),
        Field("Job_Title", "job_title"),
        Field("Sector", "work_sector"),
        Field("Hours_With_Others", "hours_with_others", parse_double),
        Field("Last_Country", "travel_country"),
    ),
)

SURVEY_V2 = Layout(
    "survey_v2",
    (
        Field("household_id", "household_id", parse_long),
        Field("Participant_id", "participant_id"),
        Field("Visit_ID", "visit_id"),
        Field("Visit_Date_Time", "visit_datetime", parse_iso_time),
        Field("DoB", "date_of_birth", _date_parser("dd/MM/yyyy HH:mm")),
        Field("Working_Status", "work_status"),
        Field("Swab_Barcode", "swab_barcode"),
        Field("Times_Shopping", "times_shopping"),
        Field("Times_Socialising", "times_socialising"),
        Field("Hospital_Self", "hospital_self"),
        Field("Hospital_Household", "hospital_household"),
    ),
)

SURVEY_DIGITAL = Layout(
    "survey_digital",
    (
        Field("household_id", "household_id", parse_long),
        Field("participant_id", "participant_id"),
        Field("window_id", "visit_id"),
        Field("window_start", "window_start", parse_iso_time),
        Field("window_end", "window_end", parse_iso_time),
        Field("swab_taken", "swab_taken", parse_iso_time),
        Field("blood_taken", "blood_taken", parse_iso_time),
        Field("completed", "completed", parse_iso_time),
        Field("swab_received", "swab_received", parse_iso_time),
        Field("status", "status"),
        Field("last_answer", "last_answer"),
        Field("barcode", "barcode"),
        Field("barcode_correct", "barcode_correct"),
        Field("barcode_entered", "barcode_entered"),
    ),
)

PARTICIPANT_EXTRACT = Layout(
    "participant_extract",
    (
        Field("participant_id", "participant_id"),
        Field("date_of_birth", "date_of_birth", parse_date),
        Field("ethnicity", "ethnicity"),
        Field("language", "language"),
        Field("Email", "email"),
        Field("consent_1", "consent_1", parse_int),
        Field("consent_5", "consent_5", parse_int),
        Field("consent_16", "consent_16", parse_int),
    ),
)

SWAB_RESULTS = Layout(
    "swab_results",
    (
        Field("Sample", "barcode"),
        Field("Result", "result"),
        Field(
            "Date Tested",
            "tested_at",
            partial(parse_time, pattern="yyyy-MM-dd HH:mm:ss 'UTC'"),
        ),
        Field("CH1-Result", "gene_result"),
        Field("CH1-Cq", "cq_value", parse_double),
        Field("voidReason", "void_reason"),
    ),
)

BLOOD_RESULTS = Layout(
    "blood_results",
    (
        Field("Serum Source ID", "barcode"),
        Field("Plate Barcode", "plate_id"),
        Field("Well ID", "well_id"),
        Field("Detection", "detection"),
        Field("Quantitation", "antibody_value", parse_double),
        Field("Date Arrayed", "arrayed_date", parse_date),
        Field("Date Received", "received_date", parse_date),
    ),
)

MULTIPLEX_RESULTS = Layout(
    "multiplex_results",
    (
        Field("Plate", "plate_id"),
        Field("Well", "well_id"),
        Field("Sample Name", "sample_name"),
        Field("Flu Ct", "flu_ct", parse_double),
        Field("RSV Ct", "rsv_ct", parse_double),
        Field("C19 Ct", "c19_ct", parse_double),
    ),
)

HISTORICAL_BLOOD = Layout(
    "historical_blood",
    (
        Field("sample_id", "barcode"),
        Field("net_signal", "net_signal", parse_long),
        Field("interpretation", "interpretation"),
        Field("received_dt", "received_date", _date_parser("yyyy/MM/dd")),
    ),
)

VACCINE_CAPTURE = Layout(
    "vaccine_capture",
    (
        Field("participant_id", "participant_id"),
        Field("vaccine_date_1", "vaccine_date_1", _date_parser("dd-MM-yyyy")),
        Field("vaccine_type_1", "vaccine_type_1"),
        Field("vaccine_date_2", "vaccine_date_2", _date_parser("dd-MM-yyyy")),
        Field("vaccine_type_2", "vaccine_type_2"),
    ),
)

DECLARED_LAYOUTS = (
    SURVEY_V0,
    SURVEY_V1,
    SURVEY_V2,
    SURVEY_DIGITAL,
    PARTICIPANT_EXTRACT,
    SWAB_RESULTS,
    BLOOD_RESULTS,
    MULTIPLEX_RESULTS,
    HISTORICAL_BLOOD,
    VACCINE_CAPTURE,
)

OCCUPATION_BATCHES = FlexibleLayout(
    "occupation_batches",
    {"job_title": "title", "job_role": "role|responsibilities", "code": "code|SOC"},
)
