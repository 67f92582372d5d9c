"""Categorical variables derived from the answers in a single response."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, any_of, as_column, is_true
from panelwright.functions.recode import (
    ANY,
    decision_table,
    first_match,
    regroup,
    yes_no,
)
from panelwright.functions.rowwise import (
    all_not_null,
    any_in,
    count_true,
    is_one_of,
    is_yes,
)

# Maps each cohort to (swab required, blood required).
SAMPLES_BY_COHORT = {
    "Swab Only": (True, False),
    "Blood and Swab": (True, True),
    "Questionnaire Only": (False, False),
}

EMPLOYED_STATUSES = ("Employed", "Self-employed", "Furloughed")

_WORN = ("Sometimes", "Always")
_COVERED = "Already covered"
_NOT_WORN = ("Never", "Not going")

# Columns: face covering at work, face covering in other enclosed places, resulting category.
FACE_COVERING_TABLE = (
    (_WORN, (*_WORN, _COVERED), "Both"),
    (_COVERED, _WORN, "Both"),
    (_WORN, ANY, "Work only"),
    (ANY, _WORN, "Elsewhere only"),
    (_COVERED, ANY, "Already covered"),
    (ANY, _COVERED, "Already covered"),
    (_NOT_WORN, _NOT_WORN, "No"),
)

# Columns: completion status, form started, response window not yet ended, resulting sample merge type.
MERGE_TYPE_TABLE = (
    (("Submitted", "Completed"), ANY, ANY, "Matched"),
    (("Partially Completed", "New"), True, True, "Temporary Orphan"),
    (("Partially Completed", "New"), True, False, "Matched"),
    ("New", False, True, "Potential Orphan"),
    ("New", False, False, "Permanent Orphan"),
)

# Recorded statuses of forms that are complete enough to treat an unselected symptom as "No".
ANSWERED_STATUSES = ("Submitted", "Completed", "Auto Completed", "Partially Completed")

# Columns: recorded status, form submitted, form started, response window state, resulting progress.
FORM_PROGRESS_TABLE = (
    (ANY, True, ANY, ANY, "Submitted"),
    ("Submitted", ANY, ANY, ANY, "Submitted"),
    (("Completed", "Auto Completed"), ANY, ANY, ANY, "Completed"),
    (ANY, False, True, "Closed", "Completed"),
    (ANY, False, True, ("New", "Open"), "In progress"),
    (ANY, False, False, "Open", "New"),
)


def any_yes(answers: Iterable[ColumnOrName]) -> Column:
    """Return Yes if any answer is Yes, otherwise No if any is No, otherwise null."""
    answers = list(answers)
    return first_match((any_in(answers, "Yes"), "Yes"), (any_in(answers, "No"), "No"))


def any_selected(
    pages: Iterable[ColumnOrName], none_of_these: str = "None of these"
) -> Column:
    """Return Yes if a multi-page, multi-select question has any selection other than ``none_of_these``.

    Otherwise return No if every page was answered, or null if not.
    """
    pages = [as_column(page) for page in pages]
    has_selection = any_of(
        F.exists(page, lambda option: ~option.startswith(none_of_these))
        for page in pages
    )
    return first_match((has_selection, "Yes"), (all_not_null(pages), "No"))


def classify_household_exposure(
    own_answer: ColumnOrName, others_answer: ColumnOrName
) -> Column:
    """Classify who visited a setting such as a hospital: ``Self``, ``Household`` or ``Nobody``, in priority order."""
    return first_match(
        (is_yes(own_answer), "Self"),
        (is_yes(others_answer), "Household"),
        otherwise="Nobody",
    )


def work_status_group(work_status: ColumnOrName) -> Column:
    """Recode work status, mapping ``EMPLOYED_STATUSES`` to ``Employed`` and null to ``Unknown``."""
    return regroup(work_status, {"Employed": EMPLOYED_STATUSES}, if_null="Unknown")


def binary_ethnic_group(ethnic_group: ColumnOrName) -> Column:
    group = as_column(ethnic_group)
    return first_match((group == "White", "White"), (group.isNotNull(), "Non-White"))


def social_care_role(
    sector: ColumnOrName, care_home_work: ColumnOrName, direct_contact: ColumnOrName
) -> Column:
    """Classify social care workers by setting and direct contact. Other sectors return No; null returns null."""
    setting = F.when(is_yes(care_home_work), "Care home").otherwise("Other")
    in_social_care = as_column(sector) == "Social care"
    return first_match(
        (in_social_care, _append_facing_suffix(setting, direct_contact)),
        (~in_social_care, "No"),
    )


def care_role(area: ColumnOrName, direct_contact: ColumnOrName) -> Column:
    """Return the care area with a facing or non-facing suffix, or No if the area is null."""
    return F.coalesce(
        _append_facing_suffix(as_column(area), direct_contact), F.lit("No")
    )


def yes_no_if_working_age(age: ColumnOrName, condition: Column) -> Column:
    """Return Yes or No for ages 16 to 74, an age range label for other ages, or null if the age is unknown."""
    age = as_column(age)
    return first_match(
        (age >= 75, ">=75y"), (age >= 16, yes_no(condition)), (age >= 0, "<=15y")
    )


def face_covering(at_work: ColumnOrName, elsewhere: ColumnOrName) -> Column:
    return decision_table([at_work, elsewhere], FACE_COVERING_TABLE)


def form_outcome(
    completed_at: ColumnOrName, flushed: ColumnOrName, identity_confirmed: ColumnOrName
) -> Column:
    """Classify a web form's final outcome. A *flushed* form was submitted automatically when it expired."""
    return first_match(
        (is_one_of(identity_confirmed, "No"), "Non-response"),
        (is_true(as_column(flushed)), "Partially Completed"),
        (as_column(completed_at).isNotNull(), "Completed"),
        otherwise="Not Completed",
    )


def form_progress(
    status: ColumnOrName,
    started_at: ColumnOrName,
    submitted_at: ColumnOrName,
    window_state: Column,
) -> Column:
    """Derive a web form's progress from its recorded status and timestamps.

    A form that was started but never submitted counts as completed once its response window has closed.
    """
    inputs = [
        status,
        as_column(submitted_at).isNotNull(),
        as_column(started_at).isNotNull(),
        window_state,
    ]
    return decision_table(inputs, FORM_PROGRESS_TABLE)


def window_status(start: ColumnOrName, end: ColumnOrName, as_of_date: Column) -> Column:
    """Return the response window's state on a date: ``Closed``, ``New``, ``Open``, or null if unknown."""
    start, end = as_column(start), as_column(end)
    return first_match(
        (as_of_date > end, "Closed"),
        (as_of_date < start, "New"),
        (as_of_date.between(start, end), "Open"),
    )


def merge_type(
    status: ColumnOrName,
    started_at: ColumnOrName,
    window_end: ColumnOrName,
    as_of_date: Column,
) -> Column:
    """Classify a form by whether samples can be matched to it now, possibly later, or never."""
    inputs = [
        status,
        as_column(started_at).isNotNull(),
        as_column(window_end) > as_of_date,
    ]
    return decision_table(inputs, MERGE_TYPE_TABLE)


def outstanding_reason(
    cohort: ColumnOrName,
    completed_at: ColumnOrName,
    swab: ColumnOrName,
    blood: ColumnOrName,
) -> Column:
    """Return the code for missing items: tests only (``TNR``), form only (``QNR``) or any other case (``FNR``)."""
    form_returned = as_column(completed_at).isNotNull()

    def get_reason(required: tuple[bool, bool]) -> Column:
        samples = [
            as_column(sample)
            for sample, is_required in zip((swab, blood), required, strict=True)
            if is_required
        ]
        if not samples:
            return F.when(~form_returned, "FNR")
        missing_count = count_true(sample.isNull() for sample in samples)
        table = ((True, 0, None), (True, len(samples), "TNR"), (False, 0, "QNR"))
        return decision_table([form_returned, missing_count], table, otherwise="FNR")

    return first_match(
        *(
            (as_column(cohort) == name, get_reason(required))
            for name, required in SAMPLES_BY_COHORT.items()
        )
    )


def _append_facing_suffix(setting: Column, direct_contact: ColumnOrName) -> Column:
    return F.concat(
        setting, F.when(is_yes(direct_contact), ", facing").otherwise(", non-facing")
    )
