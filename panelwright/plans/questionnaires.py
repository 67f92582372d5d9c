"""Ingest each questionnaire version and harmonise its answers to common column names and values.

Each file is loaded into a raw table once, and each run's batch is appended to the harmonised table. When corrections
or withdrawals change, only the earlier batches that contain the affected records are reprocessed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.answers import form_outcome, classify_household_exposure
from panelwright.functions.columns import is_true
from panelwright.functions.dates import (
    timestamp_from_12_hour,
    to_day,
    coalesce_with_source,
    add_days,
)
from panelwright.functions.identifiers import resolve_barcode, clean_home_visit_barcode
from panelwright.functions.parsing import parse_date, parse_int, parse_iso_time
from panelwright.functions.recode import (
    null_if_out_of_range,
    recode,
    recode_to_int,
    replace_where,
    yes_no,
)
from panelwright.functions.rowwise import any_not_null, sum_non_null
from panelwright.functions.text import (
    sentence_case,
    upper_alphanumeric,
    add_prefix,
    remove_line_breaks,
)
from panelwright.operators.corrections import apply_corrections, split_extracted
from panelwright.operators.dedupe import deduplicate_with_count
from panelwright.operators.joins import join_lookup, semi_join, anti_join
from panelwright.operators.unions import union_all
from panelwright.plans.study import FIRST_CASE_DATE, TEST_ID_MARKER
from panelwright.plans.work_status import codings_of
from panelwright.scratch import materialise
from panelwright.sources import layouts
from panelwright.sources.delimited import LINE_KEY, Layout
from panelwright.sources.intake import IngestionBatch, FileIngestor, read_valid_records
from panelwright.sources.journal import Journal
from panelwright.sources.landing import delivery_time
from panelwright.sources.rules import CodingRules
from panelwright.sources.submissions import SUBMISSIONS, get_last_answer
from panelwright.sources.tables import Tables
from panelwright.sources.warehouse import Warehouse

VISIT_FIELDS = (
    *LINE_KEY,
    "household_id",
    "participant_id",
    "visit_id",
    "visit_datetime",
    "date_of_birth",
)

# The highest answer to "how often did you go out" is "7 times or more".
MAX_TIMES_OUTSIDE = 7

# Days a kit may be used before its window opens, and the approximate postal transit time in days.
EARLY_USE_DAYS = 4
POSTAL_DAYS = 2

WEB_SWAB_PREFIX = "SWT"

HARMONISING_RULES = ("work_location", "work_status", "times")

# Stored for downstream stages, but dropped from the DataFrames that the ingestion jobs return.
DETAILED_CODINGS = ("status_detail", "status_summary")
FORM_DETAILS = (
    "household_id",
    "window_start",
    "window_end",
    "completed_datetime",
    "samples_taken_datetime",
)


def harmonise_v0(records: DataFrame, rules: CodingRules) -> DataFrame:
    return records.select(
        *VISIT_FIELDS,
        F.lit(0).alias("survey_version"),
        F.coalesce("sex", "gender").alias("sex"),
        recode("work_location", rules.value_map("work_location")).alias(
            "work_location"
        ),
        yes_no(F.col("swab_barcode").isNotNull()).alias("swab_taken"),
        clean_home_visit_barcode("swab_barcode").alias("swab_barcode"),
        "onset_date",
        replace_where("test_result", F.col("onset_date") < FIRST_CASE_DATE, None).alias(
            "test_result"
        ),
    )


def harmonise_v1(records: DataFrame, rules: CodingRules) -> DataFrame:
    return records.select(
        *VISIT_FIELDS,
        F.lit(1).alias("survey_version"),
        *codings_of("work_status", rules),
        "job_title",
        # This version asked about the job only when it had changed.
        yes_no(any_not_null(["job_title", "work_sector"])).alias("job_changed"),
        null_if_out_of_range("hours_with_others", 0, 24).alias("hours_with_others"),
        F.upper("travel_country").alias("travel_country"),
    )


def harmonise_v2(records: DataFrame, rules: CodingRules) -> DataFrame:
    outing_counts = [
        recode_to_int(name, rules.value_map("times"))
        for name in ("times_shopping", "times_socialising")
    ]
    return records.select(
        *VISIT_FIELDS,
        F.lit(2).alias("survey_version"),
        *codings_of("work_status", rules),
        F.upper("swab_barcode").alias("swab_barcode"),
        sum_non_null(outing_counts, at_most=MAX_TIMES_OUTSIDE).alias("times_outside"),
        classify_household_exposure("hospital_self", "hospital_household").alias(
            "household_hospital"
        ),
    )


def harmonise_digital(
    records: DataFrame, _rules: CodingRules | None = None
) -> DataFrame:
    """Harmonise web forms, which have no visit, using the most reliable available timestamp as the visit time."""
    earliest = add_days("window_start", -EARLY_USE_DAYS)
    latest = F.least("swab_received", "window_end")
    visit = coalesce_with_source(
        {
            **{
                name: null_if_out_of_range(name, earliest, latest)
                for name in ("swab_taken", "blood_taken", "completed")
            },
            "swab_received": add_days("swab_received", -POSTAL_DAYS),
            "window_start": F.col("window_start"),
        }
    )
    enriched = records.withColumns(
        {
            "file_date": delivery_time(),
            "status": sentence_case("status"),
            "visit": visit,
        }
    )
    should_auto_complete = (
        (F.col("status") == "In progress")
        & (F.col("window_end") < F.col("file_date"))
        & F.col("last_answer").isNotNull()
    )
    return enriched.select(
        *LINE_KEY,
        "participant_id",
        "visit_id",
        F.lit(3).alias("survey_version"),
        "file_date",
        F.col("visit.value").alias("visit_datetime"),
        F.col("visit.source").alias("visit_date_source"),
        replace_where("status", should_auto_complete, "Auto Completed").alias(
            "completion_status"
        ),
        resolve_barcode("barcode", "barcode_correct", "barcode_entered").alias(
            "swab_barcode"
        ),
        "household_id",
        *(to_day(name).alias(name) for name in ("window_start", "window_end")),
        F.col("completed").alias("completed_datetime"),
        F.col("swab_taken").alias("samples_taken_datetime"),
    )


def harmonise_submissions(forms: DataFrame, rules: CodingRules) -> DataFrame:
    """Flatten forms into deduplicated responses, excluding feedback, flushed and test forms."""
    is_excluded = (
        (F.col("feedback_count") > 0)
        | F.col("flushed")
        | F.col("participant_id").contains(TEST_ID_MARKER)
    )
    parsed = forms.where(~is_true(is_excluded)).withColumns(
        {
            "completed_datetime": parse_iso_time("submitted_at"),
            "swab_day": parse_date(get_last_answer("T1")),
            "swab_hour": parse_int(get_last_answer("T2")),
            "swab_minute": parse_int(get_last_answer("T3")),
        }
    )
    swab_taken = timestamp_from_12_hour(
        F.col("swab_day"),
        F.col("swab_hour"),
        F.col("swab_minute"),
        get_last_answer("T4"),
    )
    responses = parsed.select(
        "file_path",
        "participant_id",
        F.col("window_id").alias("visit_id"),
        "completed_datetime",
        recode("language", rules.value_map("language")).alias("form_language"),
        remove_line_breaks(get_last_answer("J1")).alias("job_title"),
        get_last_answer("S1").alias("symptoms"),
        swab_taken.alias("swab_taken_datetime"),
        add_prefix(upper_alphanumeric(get_last_answer("B1")), WEB_SWAB_PREFIX).alias(
            "swab_barcode"
        ),
        form_outcome("completed_datetime", "flushed", get_last_answer("N1")).alias(
            "completion_status"
        ),
    )
    return deduplicate_with_count(responses, apart_from="file_path")


@dataclass(frozen=True)
class Questionnaire:
    """A delimited questionnaire version: its file layout and the transform that harmonises its typed records."""

    layout: Layout
    harmonise: Callable[[DataFrame, CodingRules], DataFrame]

    def process(self, records: DataFrame, tables: Tables) -> dict[str, DataFrame]:
        """Apply corrections before type casting, and return harmonised and withdrawn records keyed by table name."""
        dataset = self.layout.dataset
        corrected = apply_corrections(
            records,
            tables.corrections(dataset),
            "visit_id",
            self.layout.names_by_heading,
        )
        retained, extracted = split_extracted(corrected)
        return {
            dataset: self.harmonise(self.layout.typed(retained), tables.rules),
            f"{dataset}_extracted": extracted,
        }

    def ingest(self, tables: Tables, warehouse: Warehouse) -> DataFrame:
        """Incrementally update the ``<dataset>`` and ``<dataset>_extracted`` tables, and return ``<dataset>``."""
        ingestor = FileIngestor(warehouse, self.layout, tables)
        self._revise(ingestor.raw_table, tables, warehouse)
        ingestor.load_new(
            lambda new: warehouse.append_all(
                self.process(new.records, tables), batch=new.batch
            )
        )
        return warehouse.read(self.layout.dataset)

    def harmonised(self, tables: Tables, warehouse: Warehouse) -> DataFrame:
        """Read the table written by ``ingest``, or compute the same rows from the source files if it does not exist."""
        dataset = self.layout.dataset
        if warehouse.exists(dataset):
            return warehouse.read(dataset)
        return self.process(
            read_valid_records(self.layout, tables.lines(dataset)), tables
        )[dataset]

    def _revise(self, raw_table: str, tables: Tables, warehouse: Warehouse) -> None:
        """Reprocess the batches affected by changed corrections, or all batches if the rules have changed.

        The applied corrections and rules version are recorded last, in ``<dataset>_corrections`` and the journal, so
        an interrupted revision is retried on the next run.
        """
        dataset = self.layout.dataset
        version = tables.rules.version(*HARMONISING_RULES)
        corrections = tables.corrections(dataset)
        journal = Journal(warehouse, dataset)
        stale_batches = warehouse.batches(raw_table)
        if stale_batches and (journal.last() or {}).get("rules_version") == version:
            applied = warehouse.read(f"{dataset}_corrections")
            changed = materialise(
                corrections.subtract(applied).union(applied.subtract(corrections))
            )
            if changed.isEmpty():
                return
            affected_ids = changed.select(F.col("record_id").alias("visit_id"))
            stale_batches = _collect_batch_names(
                semi_join(
                    warehouse.read_with_batches(raw_table), affected_ids, "visit_id"
                )
            )
        for batch in stale_batches:
            for table, df in self.process(
                warehouse.read_batch(raw_table, batch), tables
            ).items():
                if batch in warehouse.batches(table):
                    warehouse.replace_batch(table, df, batch)
        warehouse.overwrite(f"{dataset}_corrections", corrections)
        journal.record(rules_version=version)


V0 = Questionnaire(layouts.SURVEY_V0, harmonise_v0)
V1 = Questionnaire(layouts.SURVEY_V1, harmonise_v1)
V2 = Questionnaire(layouts.SURVEY_V2, harmonise_v2)
DIGITAL = Questionnaire(layouts.SURVEY_DIGITAL, harmonise_digital)
DELIMITED_VERSIONS = (V0, V1, V2, DIGITAL)


def ingest_submissions(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Append forms from new JSON files and return the table.

    Forms are deduplicated across files, keeping the one whose file path sorts first.
    """
    table = SUBMISSIONS.dataset

    def write_batch(new_batch: IngestionBatch) -> None:
        forms = harmonise_submissions(new_batch.records, tables.rules)
        if not warehouse.exists(table):
            warehouse.append(table, forms, batch=new_batch.batch)
            return
        forms, join_keys = materialise(forms), forms.drop("file_path").columns
        existing = warehouse.read_with_batches(table)
        incoming = forms.withColumnRenamed("file_path", "new_path")
        duplicates = materialise(
            join_lookup(existing, incoming, join_keys, how="inner", nulls_match=True)
        )
        retained = duplicates.where("file_path < new_path")
        superseded = duplicates.where("file_path > new_path")
        warehouse.append(
            table,
            anti_join(forms, retained, join_keys, nulls_match=True),
            batch=new_batch.batch,
        )
        for batch in _collect_batch_names(superseded):
            remaining = anti_join(
                warehouse.read_batch(table, batch),
                superseded,
                join_keys,
                nulls_match=True,
            )
            warehouse.replace_batch(table, remaining, batch)

    FileIngestor(warehouse, SUBMISSIONS, tables).load_new(write_batch)
    return warehouse.read(table)


def ingest_survey_v0(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest home-visit questionnaire v0: coalesce sex and gender, recode work locations and clean barcodes."""
    return V0.ingest(Tables(spark, data_dir), Warehouse(spark, warehouse_dir))


def ingest_survey_v1(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest home-visit questionnaire v1: recode work statuses, null out-of-range hours and upper-case countries."""
    return V1.ingest(Tables(spark, data_dir), Warehouse(spark, warehouse_dir)).drop(
        *DETAILED_CODINGS
    )


def ingest_survey_v2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest home-visit questionnaire v2: sum outing counts and classify household hospital exposure."""
    return V2.ingest(Tables(spark, data_dir), Warehouse(spark, warehouse_dir)).drop(
        *DETAILED_CODINGS
    )


def ingest_digital_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest delimited web forms: derive visit times and auto-complete expired, unsubmitted forms with answers."""
    return DIGITAL.ingest(
        Tables(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).drop(*FORM_DETAILS)


def ingest_json_submissions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest JSON web forms as flattened responses, excluding feedback, flushed, test and duplicate forms."""
    return ingest_submissions(Tables(spark, data_dir), Warehouse(spark, warehouse_dir))


def union_survey_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Union the four delimited versions into one table with all their columns, and return its main columns."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    combined = union_all(
        [version.harmonised(tables, warehouse) for version in DELIMITED_VERSIONS]
    )
    return warehouse.overwrite("combined_responses", combined).select(
        *LINE_KEY,
        "survey_version",
        "participant_id",
        "visit_id",
        "visit_datetime",
        "date_of_birth",
        "sex",
        "work_status",
        "swab_barcode",
        "completion_status",
    )


def _collect_batch_names(df: DataFrame) -> list[str]:
    return sorted(row.batch for row in df.select("batch").distinct().collect())
