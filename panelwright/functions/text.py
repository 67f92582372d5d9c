"""Free-text cleaning functions. Nulls are preserved unless documented otherwise."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, any_of, as_column

# Normalised placeholder responses that mean "no job".
NO_JOB_ANSWERS = ("NA", "N A", "NO", "NONE", "NOT APPLICABLE")


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def upper_alphanumeric(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits, and convert to upper case."""
    return F.upper(F.regexp_replace(as_column(text), "[^A-Za-z0-9]+", ""))


def remove_line_breaks(text: ColumnOrName) -> Column:
    return F.replace(F.replace(as_column(text), F.lit("\r")), F.lit("\n"))


def sentence_case(text: ColumnOrName) -> Column:
    """Convert the first character to upper case and the rest to lower case."""
    text = as_column(text)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def snake_case(text: ColumnOrName) -> Column:
    """Replace each run of characters other than ASCII letters and digits with ``_``, and convert to lower case."""
    return F.lower(F.regexp_replace(as_column(text), "[^A-Za-z0-9]+", "_"))


def normalise_upper(text: ColumnOrName) -> Column:
    """Convert to upper case, collapse and trim whitespace, and strip a trailing full stop. Accents are preserved."""
    normalised = F.trim(F.regexp_replace(F.upper(as_column(text)), r"\s+", " "))
    return F.regexp_replace(normalised, r" ?\.\z", "")


def clean_job_answer(text: ColumnOrName) -> Column:
    """Normalise a job title or role to single-spaced words of A-Z, 0-9 and ``&``.

    Return null if the result is empty or one of ``NO_JOB_ANSWERS``.
    """
    stripped = F.regexp_replace(F.upper(as_column(text)), r"[^A-Z0-9&\s-]+", "")
    normalised = F.trim(F.regexp_replace(stripped, r"[\s-]+", " "))
    return null_if_empty(
        F.regexp_replace(normalised, rf"^(?:{'|'.join(NO_JOB_ANSWERS)})\z", "")
    )


def replace_patterns(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply regex replacements in order."""
    text = as_column(text)
    for pattern, replacement in replacements.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def add_prefix(text: ColumnOrName, prefix: str) -> Column:
    return F.concat(F.lit(prefix), as_column(text))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    return any_of(as_column(text).contains(substring) for substring in substrings)


def is_malformed_email(address: ColumnOrName) -> Column:
    """Flag malformed emails. A valid one has no spaces, one ``@``, a non-empty local part and a dot in the domain."""
    return ~as_column(address).rlike(r"^[^@ ]++@[^@ .]*+\.[^@ ]*+\z")
