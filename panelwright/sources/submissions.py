"""Web form submissions: each file is a single line containing a JSON array of forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An answer's value may be a string, an integer or an array of strings; a variant preserves the original type.
FORMS_SCHEMA = """
    array<struct<
        submitted_at: string,
        flushed: boolean,
        language: string,
        survey_metadata: struct<participant_id: string, window_id: string>,
        data: struct<
            answers: array<struct<value: variant>>,
            answer_codes: array<struct<code: string>>,
            feedback_count: bigint
        >
    >>
"""


class SubmissionFormat:
    """Validates and parses submission files; the JSON counterpart of a delimited ``Layout``."""

    dataset = "submissions"

    def check(self, lines: DataFrame) -> DataFrame:
        """Validate that each file's first line is a single, complete JSON array of forms. Returns one row per file."""
        form_counts = lines.select(
            "file_path", F.array_size(_parse_forms()).alias("forms")
        )
        files = form_counts.groupBy("file_path").agg(
            F.max("forms").alias("record_count")
        )
        is_valid = F.col("record_count").isNotNull()
        return files.withColumns(
            {
                "is_valid": is_valid,
                "reason": F.when(~is_valid, "not a complete JSON array of forms"),
            }
        )

    def records(self, lines: DataFrame) -> DataFrame:
        """Return one row per form. ``answers`` holds each answer's code and text, with arrays joined by ``;``."""
        forms = lines.select(
            "file_path", F.posexplode(_parse_forms()).alias("position", "form")
        )
        codes = F.col("form.data.answer_codes.code")

        def build_answer_struct(answer: Column, position: Column) -> Column:
            value = answer["value"]
            text = F.coalesce(
                F.array_join(value.try_cast("array<string>"), ";"),
                value.try_cast("string"),
            )
            return F.struct(F.get(codes, position).alias("code"), text.alias("text"))

        return forms.select(
            "file_path",
            (F.col("position") + 1).alias("form_no"),
            "form.survey_metadata.participant_id",
            "form.survey_metadata.window_id",
            "form.submitted_at",
            "form.flushed",
            "form.language",
            "form.data.feedback_count",
            F.transform("form.data.answers", build_answer_struct).alias("answers"),
        )


SUBMISSIONS = SubmissionFormat()


def get_last_answer(code: str) -> Column:
    """Return the text of a form's last answer with the given code, or null if there is none."""
    position_from_end = F.array_position(F.reverse(F.col("answers.code")), code).cast(
        "int"
    )
    return F.get("answers.text", F.size("answers") - position_from_end)


def explode_answers(forms: DataFrame) -> DataFrame:
    """Explode forms into one row per answer, numbered from 1 within each form."""
    answers = forms.select(
        "file_path",
        "form_no",
        "participant_id",
        F.posexplode("answers").alias("position", "answer"),
    )
    return answers.select(
        "file_path",
        "form_no",
        (F.col("position") + 1).alias("answer_no"),
        "participant_id",
        "answer.code",
        F.col("answer.text").alias("answer_text"),
    )


def _parse_forms() -> Column:
    line = F.col("line")
    # The JSON parser stops after the first value. Wrapping the line in an outer array detects trailing content.
    is_single_value = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    is_complete_array = (
        (F.col("line_no") == 1) & line.rlike(r"^\s*\[") & is_single_value
    )
    return F.when(
        is_complete_array,
        F.from_json(line, FORMS_SCHEMA, {"allowSingleQuotes": "false"}),
    )
