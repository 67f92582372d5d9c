"""Ingest the landing folder's datasets and conform the loaded tables to the schemas that analysis steps expect."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.identifiers import normalise_barcode, null_if_blank_serial
from panelwright.operators.joins import join_lookup
from panelwright.operators.numbering import dense_ids
from panelwright.operators.unions import union_all
from panelwright.plans import lab_files, register_files
from panelwright.plans.questionnaires import DELIMITED_VERSIONS, ingest_submissions
from panelwright.plans.study import CURRENT_VERSION, FIRST_WEB_VERSION
from panelwright.session import run_concurrently
from panelwright.sources.journal import Journal
from panelwright.sources.landing import delivery_time
from panelwright.sources.layouts import BLOOD_RESULTS, OCCUPATION_BATCHES, SWAB_RESULTS
from panelwright.sources.submissions import SUBMISSIONS
from panelwright.sources.tables import Tables
from panelwright.sources.warehouse import Warehouse

_RESPONSE_TABLES = [version.layout.dataset for version in DELIMITED_VERSIONS]
_CODING_TABLE = f"{OCCUPATION_BATCHES.dataset}_raw"


def ingest_all_datasets(tables: Tables, warehouse: Warehouse) -> None:
    """Ingest new questionnaire, lab result, participant extract and occupation coding files concurrently."""
    jobs = (
        register_files.ingest_participant_extract,
        register_files.normalise_occupation_files,
    )
    run_concurrently(
        tables.spark,
        *(partial(version.ingest, tables, warehouse) for version in DELIMITED_VERSIONS),
        partial(ingest_submissions, tables, warehouse),
        partial(lab_files.load_new_results, tables, warehouse),
        *(partial(job, tables.spark, tables.data_dir, warehouse.root) for job in jobs),
    )


def conform_loaded_tables(tables: Tables, warehouse: Warehouse) -> None:
    """Overwrite ``loaded_responses``, ``loaded_lab_results`` and ``loaded_occupation_codes`` if any source changed.

    Skipping the write when sources are unchanged lets an interrupted downstream pipeline resume.
    """
    sources = (
        *_RESPONSE_TABLES,
        SUBMISSIONS.dataset,
        SWAB_RESULTS.dataset,
        BLOOD_RESULTS.dataset,
        _CODING_TABLE,
    )
    versions = [warehouse.writes(table)[-1].path for table in sources]
    versions += map(tables.version, ("participants", "occupation_codes"))
    journal = Journal(warehouse, "loaded_tables")
    if (journal.last() or {}).get("versions") != versions:
        codes = warehouse.read(_CODING_TABLE).select(
            "job_title", "job_role", "code", F.lit("coder").alias("origin")
        )
        conformed = {
            "loaded_responses": _conform_responses(warehouse, tables["participants"]),
            "loaded_lab_results": _conform_lab_results(warehouse),
            "loaded_occupation_codes": tables["occupation_codes"].unionByName(codes),
        }
        warehouse.overwrite_all(conformed)
        journal.record(versions=versions)


def _conform_responses(warehouse: Warehouse, participants: DataFrame) -> DataFrame:
    """Union all five survey versions and assign ``row_id`` in delivery order.

    For JSON forms, ``household_id`` is looked up in the participant register.
    """
    forms = warehouse.read(SUBMISSIONS.dataset).withColumnRenamed(
        "swab_taken_datetime", "samples_taken_datetime"
    )
    visit_time = F.coalesce("samples_taken_datetime", "completed_datetime")
    forms = forms.withColumns(
        {"survey_version": F.lit(CURRENT_VERSION), "visit_datetime": visit_time}
    )
    enriched_forms = join_lookup(
        forms, participants.select("participant_id", "household_id"), "participant_id"
    )
    # Home-visit samples are taken during the visit, so the sample time defaults to the visit time.
    home_visit_time = F.when(
        F.col("survey_version") < FIRST_WEB_VERSION, F.col("visit_datetime")
    )
    responses = union_all(
        [*map(warehouse.read, _RESPONSE_TABLES), enriched_forms]
    ).withColumns(
        {
            "file_date": delivery_time(),
            "samples_taken_datetime": F.coalesce(
                "samples_taken_datetime", home_visit_time
            ),
        }
    )
    with_ids = dense_ids(
        responses,
        ["file_date", "file_path", "line_no", F.xxhash64(*responses.columns)],
        "row_id",
    )
    return with_ids.withColumnRenamed("file_path", "source_file").drop("line_no")


def _conform_lab_results(warehouse: Warehouse) -> DataFrame:
    barcode = null_if_blank_serial(normalise_barcode("barcode")).alias("barcode")
    swab_results = warehouse.read(SWAB_RESULTS.dataset).select(
        barcode,
        F.lit("swab").alias("test_type"),
        F.col("tested_at").alias("received_at"),
        F.col("result").alias("swab_result"),
        "cq_value",
    )
    blood_results = warehouse.read(BLOOD_RESULTS.dataset).select(
        barcode,
        F.lit("blood").alias("test_type"),
        F.col("received_date").cast("timestamp").alias("received_at"),
        "arrayed_date",
        "antibody_value",
    )
    return union_all([swab_results, blood_results])
