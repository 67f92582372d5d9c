"""Cleaning and normalisation of manually entered barcodes and postcodes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.recode import recode
from panelwright.functions.text import null_if_empty, upper_alphanumeric

# Valid prefixes and leading serial digits for home-visit kit barcodes. The first prefix is the most common and is used
# as the default.
KIT_PREFIXES = ("OKS", "OKW", "OKC", "OKN")
SERIAL_FIRST_DIGITS = "027"
SERIAL_LENGTH = 8
MIN_SERIAL_LENGTH = 4

COUNTRY_BY_REGION_LETTER = {
    "E": "England",
    "W": "Wales",
    "S": "Scotland",
    "N": "Northern Ireland",
}


def normalise_barcode(barcode: ColumnOrName) -> Column:
    """Uppercase a barcode and strip non-alphanumeric characters, returning null if the result is empty."""
    return null_if_empty(upper_alphanumeric(barcode))


def null_if_blank_serial(barcode: ColumnOrName) -> Column:
    """Replace "no kit" placeholder barcodes (all zeros after the three-character prefix) with null."""
    barcode = as_column(barcode)
    return F.when(~barcode.rlike(r"^.{3}0+\z"), barcode)


def clean_home_visit_barcode(barcode: ColumnOrName) -> Column:
    """Normalise a handwritten kit barcode to a known prefix and eight-digit serial, or null if no serial is found.

    Look-alike characters are corrected: 0 and Q become O in the prefix, and O and I become 0 and 1 in the serial.
    """
    barcode = as_column(barcode)
    prefix_pattern = "|".join(KIT_PREFIXES)
    text = upper_alphanumeric(barcode)
    serial_pattern = rf"[0-9OI]{{{MIN_SERIAL_LENGTH},{SERIAL_LENGTH}}}\z"
    entered_serial = F.regexp_extract(text, serial_pattern, 0)
    entered_prefix = F.translate(F.regexp_replace(text, serial_pattern, ""), "0Q", "OO")
    prefix = F.regexp_replace(
        entered_prefix, rf"^(?!(?:{prefix_pattern})\z).*", KIT_PREFIXES[0]
    )
    digits = F.lpad(F.translate(entered_serial, "OI", "01"), SERIAL_LENGTH, "0")
    serial = F.regexp_replace(digits, f"^[^{SERIAL_FIRST_DIGITS}]", "0")
    # Fast path: most barcodes are already valid and need only one regex match.
    valid_pattern = rf"^(?:{prefix_pattern})(?!0+\z)[{SERIAL_FIRST_DIGITS}][0-9]{{{SERIAL_LENGTH - 1}}}\z"
    return F.when(barcode.rlike(valid_pattern), barcode).when(
        entered_serial.rlike("[^0]"), F.concat(prefix, serial)
    )


def resolve_barcode(
    issued: ColumnOrName, is_correct: ColumnOrName, entered: ColumnOrName
) -> Column:
    """Return the entered barcode if the participant marked the issued one as wrong, falling back to the issued one."""
    return F.coalesce(
        F.when(as_column(is_correct) == "No", as_column(entered)), as_column(issued)
    )


def clean_postcode(postcode: ColumnOrName) -> Column:
    """Format a postcode as seven characters, padding the outward code to four. Return null for an invalid length."""
    text = upper_alphanumeric(postcode)
    outward = F.substring(text, 1, F.length(text) - 3)
    # Rely on concat propagating null. Inside a conditional, the cleaning would be re-evaluated for each reference.
    null_if_wrong_length = F.when(F.length(text).between(3, 7), "")
    return F.concat(
        F.rpad(outward, 4, " "), F.substring(text, -3, 3), null_if_wrong_length
    )


def outward_postcode(cleaned_postcode: ColumnOrName) -> Column:
    """Extract the outward code (district) from a cleaned postcode."""
    return F.rtrim(F.substring(as_column(cleaned_postcode), 1, 4))


def country_of_region(region_code: ColumnOrName) -> Column:
    """Map a region code's first letter to its country, or null if the letter is unrecognised."""
    return recode(
        F.substring(as_column(region_code), 1, 1),
        COUNTRY_BY_REGION_LETTER,
        unlisted=None,
    )


def composite_id(*parts: ColumnOrName) -> Column:
    """Concatenate the non-null parts with ``-``, returning an empty string if there are none."""
    return F.concat_ws("-", *map(as_column, parts))
