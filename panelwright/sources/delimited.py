"""Parse delimited files, validate them against a layout and convert their fields to the declared types.

``.txt`` files are delimited by ``|`` and all others by ``,``. A double-quoted field may contain the delimiter, and
``""`` escapes a quote. Spaces around a field are trimmed, and empty fields become null.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column
from panelwright.functions.recode import first_match
from panelwright.functions.rowwise import any_null
from panelwright.operators.joins import join_lookup
from panelwright.operators.reshape import distinct_values

LINE_KEY = ("file_path", "line_no")

# Lines of up to this many characters are treated as padding, such as an end-of-file marker.
PADDING_LENGTH = 2


@dataclass(frozen=True)
class Field:
    """A source heading, its target column name and an optional parser (values remain strings by default)."""

    heading: str
    name: str
    parse: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Layout:
    """The fields that every file of a dataset must have, in order."""

    dataset: str
    fields: tuple[Field, ...]

    @property
    def names_by_heading(self) -> dict[str, str]:
        return {field.heading: field.name for field in self.fields}

    def check(self, lines: DataFrame) -> DataFrame:
        return validate_files(lines, F.lit(list(self.names_by_heading)))

    def records(self, lines: DataFrame) -> DataFrame:
        """Return one row per record, with its fields as string columns."""
        split_df = lines.where(is_record()).select(
            *LINE_KEY, _split_raw_fields().alias("pieces")
        )
        columns = (
            _field_text(f"get(pieces, {i})").alias(field.name)
            for i, field in enumerate(self.fields)
        )
        return split_df.select(*LINE_KEY, *columns)

    def typed(self, records: DataFrame) -> DataFrame:
        """Parse string columns into their declared types; unparseable values become null."""
        return records.withColumns(
            {
                field.name: field.parse(F.col(field.name))
                for field in self.fields
                if field.parse
            }
        )


def is_record() -> Column:
    return (F.col("line_no") > 1) & (F.length("line") > PADDING_LENGTH)


def parse_line_fields() -> Column:
    """Parse ``line`` into an array of fields."""
    return F.expr(f"transform({_RAW_FIELDS_SQL}, piece -> {_unquote_sql('piece')})")


def validate_files(lines: DataFrame, expected_header: Column) -> DataFrame:
    """Validate that each file's first line equals ``expected_header`` and every record has that line's field count.

    Returns one row per file. Lines are first aggregated by file and field count, so a file of any size is reduced to
    a few rows before the shuffle.
    """
    is_header = F.col("line_no") == 1
    stats_by_width = lines.groupBy(
        "file_path", F.size(_split_raw_fields()).alias("width")
    ).agg(
        F.count_if(is_record()).alias("records"),
        F.bool_or(
            F.when(is_header, parse_line_fields().eqNullSafe(expected_header))
        ).alias("header_ok"),
    )
    file_stats = stats_by_width.groupBy("file_path").agg(
        F.coalesce(F.bool_or("header_ok"), F.lit(False)).alias("header_ok"),
        F.sum("records").alias("record_count"),
        F.sum(F.when(F.col("header_ok").isNull(), F.col("records")).otherwise(0)).alias(
            "bad_records"
        ),
    )
    reason = first_match(
        (~F.col("header_ok"), "the header departs from the layout"),
        (
            F.col("bad_records") > 0,
            F.format_string(
                "%d record(s) with a wrong number of fields", "bad_records"
            ),
        ),
    )
    return file_stats.withColumns({"is_valid": reason.isNull(), "reason": reason})


def read_with_inferred_columns(lines: DataFrame) -> DataFrame:
    """Read files without a layout into one row per record, inferring string columns from the union of their headers.

    If a file has duplicate headings, the first is used. A heading that collides case-insensitively with another column
    gets a numeric suffix; the original ``heading`` is kept in each column's metadata.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", parse_line_fields().alias("headings")
    )
    headings = distinct_values(headers, F.explode("headings"))
    records = join_lookup(
        lines.where(is_record()).select(*LINE_KEY, parse_line_fields().alias("fields")),
        headers,
        "file_path",
    )
    columns, used_names = [], set(LINE_KEY)
    for heading in headings:
        name, suffix = heading, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{heading}_{suffix}"
        used_names.add(name.lower())
        position = F.array_position("headings", heading).cast("int")
        columns.append(
            F.get("fields", position - 1).alias(name, metadata={"heading": heading})
        )
    return records.select(*LINE_KEY, *columns)


def unpivot_non_null_cells(df: DataFrame) -> DataFrame:
    """Unpivot the output of ``read_with_inferred_columns`` into one row per non-null cell."""
    cells = [
        F.struct(
            F.lit(field.metadata["heading"]).alias("column_name"),
            as_column(field.name).alias("cell_value"),
        )
        for field in df.schema
        if "heading" in field.metadata
    ]
    cell_array = F.array(*cells).cast(
        "array<struct<column_name: string, cell_value: string>>"
    )
    return df.select(*LINE_KEY, F.inline(cell_array)).where(
        F.col("cell_value").isNotNull()
    )


@dataclass(frozen=True)
class FlexibleLayout:
    """Layout for manually created files, where notes may precede the header and headings vary in wording and order.

    The header is the first line within ``opening_lines`` that has at least as many non-null fields as there are
    required columns. Each heading maps to the first required column whose pattern it matches; if several map to the
    same column, the leftmost is used.
    """

    dataset: str
    heading_patterns: Mapping[str, str]
    opening_lines: int = 100

    def check(self, lines: DataFrame) -> DataFrame:
        """Return one validation result per file, with its header's line number, field count and column positions."""
        fields = F.col("fields")
        parsed_lines = lines.select(
            *LINE_KEY,
            F.when(
                F.col("line_no").between(1, self.opening_lines), parse_line_fields()
            ).alias("fields"),
        )
        is_header_candidate = F.size(F.array_compact(fields)) >= len(
            self.heading_patterns
        )
        headers = parsed_lines.groupBy("file_path").agg(
            F.min(F.when(is_header_candidate, F.struct("line_no", fields))).alias(
                "header"
            )
        )
        mapped_names = F.transform("header.fields", self._meaning)
        positions = {
            name: F.nullif(F.array_position(mapped_names, name), F.lit(0)).cast("int")
            for name in self.heading_patterns
        }
        header_error = F.concat(
            F.lit("unrecognised header: "), F.array_join("header.fields", ", ")
        )
        reason = F.when(
            any_null(positions.values()),
            F.coalesce(header_error, F.lit("no header found")),
        )
        return headers.select(
            "file_path",
            F.col("header.line_no").alias("header_line"),
            F.size("header.fields").alias("width"),
            F.struct(
                *(position.alias(name) for name, position in positions.items())
            ).alias("positions"),
            reason.isNull().alias("is_valid"),
            reason.alias("reason"),
        )

    def records(self, lines: DataFrame) -> DataFrame:
        """Extract the required columns from lines that follow the header and match its field count.

        ``lines`` must already be joined to the per-file validation results.
        """
        data_lines = lines.where(F.col("line_no") > F.col("header_line")).withColumn(
            "pieces", _split_raw_fields()
        )
        columns = (
            _field_text(f"get(pieces, positions.{name} - 1)").alias(name)
            for name in self.heading_patterns
        )
        return data_lines.where(F.size("pieces") == F.col("width")).select(
            *LINE_KEY, *columns
        )

    def _meaning(self, heading: Column) -> Column:
        return first_match(
            *(
                (heading.rlike(pattern), name)
                for name, pattern in self.heading_patterns.items()
            )
        )


def _split_line_sql(separator: str) -> str:
    escaped_sep = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
    field_pattern = rf'{escaped_sep}( *+"(?:[^"]++|"")*+" *+(?={escaped_sep}|\z)|[^{escaped_sep}]*+)'
    quote_aware_split = f"regexp_extract_all('{separator}' || line, r'{field_pattern}')"
    return f"""if(contains(line, '"'), {quote_aware_split}, split(line, r'{escaped_sep}'))"""


# These are SQL strings rather than Column objects because a layout may repeat them for hundreds of fields.
_RAW_FIELDS_SQL = (
    f"if(endswith(file_path, '.txt'), {_split_line_sql('|')}, {_split_line_sql(',')})"
)


def _unquote_sql(field_sql: str) -> str:
    text = f"trim({field_sql})"
    unquoted = f"""replace(substring({text}, 2, length({text}) - 2), '""', '"')"""
    return f"""CASE WHEN {text} IN ('', '""') THEN NULL WHEN {text} LIKE '"%"' THEN {unquoted} ELSE {text} END"""


def _split_raw_fields() -> Column:
    """Split ``line`` on its file's delimiter, preserving quotes and spaces."""
    return F.expr(_RAW_FIELDS_SQL)


def _field_text(field_sql: str) -> Column:
    return F.expr(_unquote_sql(field_sql))
