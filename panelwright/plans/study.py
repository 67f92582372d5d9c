"""Study-wide constants shared across jobs."""

from datetime import date

# No infection or contact can date from before the first known case.
FIRST_CASE_DATE = date(2019, 11, 17)

# First questionnaire version collected by web form; earlier versions were home visits.
FIRST_WEB_VERSION = 3
CURRENT_VERSION = 4

# Participant IDs that contain this marker belong to system tests.
TEST_ID_MARKER = "SMOKE"

# Maps each symptom's short name to its label in multi-select answers.
SYMPTOMS = {
    "fever": "Fever",
    "cough": "Cough",
    "smell": "Loss of smell",
    "taste": "Loss of taste",
    "fatigue": "Fatigue",
    "headache": "Headache",
}
SYMPTOM_COLUMNS = tuple(f"symptom_{name}" for name in SYMPTOMS)
CORE_SYMPTOMS = ("fever", "cough", "smell", "taste")

UNKNOWN_VACCINE = "Don't know type"

# Households of this size or larger share one size category.
LARGE_HOUSEHOLD = 5
