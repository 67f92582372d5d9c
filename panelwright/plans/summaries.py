"""Reporting jobs for the study team: the run report, configurable aggregations and approximate statistics."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import Config, load_config
from panelwright.functions.dates import month_start
from panelwright.functions.recode import first_match
from panelwright.functions.rowwise import nan_to_null
from panelwright.operators.aggregates import Statistic, summarise, with_statistics
from panelwright.operators.unions import union_all
from panelwright.plans.quality import judge_responses
from panelwright.plans.study import UNKNOWN_VACCINE
from panelwright.scratch import materialise
from panelwright.sources.tables import Tables
from panelwright.sources.warehouse import Warehouse

# Maps each test type to the column that holds its reading.
READINGS = {"swab": "cq_value", "blood": "antibody_value"}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Distinct counts are exact up to 2 ** SKETCH_BITS, and have a standard error of 0.8% above that.
SKETCH_BITS = 14

# Maximum rank error of the approximate quartiles, as a fraction of the number of readings.
RANK_ERROR = 0.0005


def build_report_sections(
    validated: DataFrame,
    responses: DataFrame,
    lab_results: DataFrame,
    file_log: DataFrame,
) -> dict[str, DataFrame]:
    """Return the run report sections keyed by name, each with ``item`` and ``row_count`` columns."""
    is_valid = F.col("is_valid")
    errors_by_run = file_log.groupBy("run_id").agg(
        F.count_if(F.col("outcome") == "error").alias("errors")
    )
    totals = [
        validated.agg(
            F.count_if(is_valid).alias("valid"),
            F.count_if(~is_valid).alias("invalid"),
            F.count_if(_has_uncoded_vaccine()).alias("uncoded_vaccines"),
        ),
        lab_results.agg(F.count("*").alias("lab_results")),
        errors_by_run.agg(
            F.coalesce(F.max_by("errors", "run_id"), F.lit(0)).alias("error_files")
        ),
    ]
    sections = {
        "totals": union_all(
            [total.unpivot([], None, "item", "row_count") for total in totals]
        ),
        "files": responses.groupBy("source_file").count(),
        "duplicates": validated.where(is_valid & (F.col("duplicate_count") > 1)).select(
            "visit_id", "duplicate_count"
        ),
    }
    return {
        name: section.toDF("item", "row_count") for name, section in sections.items()
    }


def run_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the run report: totals, row counts per source file, duplicates and responses with uncoded vaccines."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    detail_columns = (
        "participant_id",
        "visit_id",
        "vaccine_date",
        "vaccine_type",
        "vaccine_type_other",
    )
    validated = materialise(
        judge_responses(tables.responses, tables.rules, keep=detail_columns)
    )
    sections = build_report_sections(
        validated, tables.responses, tables["lab_results"], tables["file_log"]
    )
    *written_sections, _ = warehouse.overwrite_all(
        {
            **{
                f"report_{name}": df.select(F.lit(name).alias("section"), "*")
                for name, df in sections.items()
            },
            "report_uncoded_vaccines": validated.where(_has_uncoded_vaccine()).select(
                "row_id", *detail_columns
            ),
        }
    )
    return union_all(written_sections)


def aggregate_by_group(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
) -> DataFrame:
    """Write the configured per-group aggregates of a table. Defaults to each laboratory's monthly workload."""
    settings = load_config(config, "group_summary")
    summary = summarise(
        Tables(spark, data_dir)[settings["input"]],
        settings["groups"],
        _parse_statistics(settings["statistics"]),
    )
    return Warehouse(spark, warehouse_dir).overwrite(settings["output"], summary)


def aggregate_over_window(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
) -> DataFrame:
    """Write the configured running and partition-wide aggregates per row, partitioned by household by default."""
    settings = load_config(config, "window_summary")
    running_stats = _parse_statistics(settings.get("so_far", ()))
    partition_stats = _parse_statistics(settings.get("whole", ()))
    df = Tables(spark, data_dir)[settings["input"]]
    enriched = with_statistics(
        df,
        settings["groups"],
        so_far=running_stats,
        whole=partition_stats,
        order=settings.get("order", ()),
    )
    columns = [
        *settings["columns"],
        *(statistic.name for statistic in running_stats + partition_stats),
    ]
    return Warehouse(spark, warehouse_dir).overwrite(
        settings["output"], enriched.select(*columns)
    )


def approx_participant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of responding participants and households per month, per version and overall.

    A single pass builds theta sketches for each month and version pair, which are then merged for the three scopes.
    The sketches retain the smallest hashes seen, so row order and duplicate rows do not affect the estimates.
    """
    id_columns = {"participants": "participant_id", "households": "household_id"}
    responses = Tables(spark, data_dir).responses
    sketches = responses.groupBy(
        month_start("visit_datetime").alias("month"), "survey_version"
    ).agg(
        F.count("*").alias("responses"),
        *(
            F.theta_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ),
    )
    scopes = {
        "month": F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("unknown")),
        "version": F.col("survey_version").cast("string"),
        "all": F.lit("all"),
    }
    scope_map = F.map_from_arrays(F.lit(list(scopes)), F.array(*scopes.values()))
    scoped = sketches.select("*", F.explode(scope_map).alias("scope", "scope_value"))
    # Ensure the overall row exists even if there are no responses.
    default_total = spark.sql(
        "SELECT 'all' AS scope, 'all' AS scope_value, 0L AS responses"
    )
    return (
        scoped.unionByName(default_total, allowMissingColumns=True)
        .groupBy("scope", "scope_value")
        .agg(
            F.sum("responses").alias("responses"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(
                    name
                )
                for name in id_columns
            ),
        )
    )


def approx_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise readings per test type and laboratory: exact count, min, max and mean, and approximate quartiles."""
    reading = first_match(
        *(
            (F.col("test_type") == test_type, F.col(name))
            for test_type, name in READINGS.items()
        )
    )
    lab_results = Tables(spark, data_dir)["lab_results"]
    readings = lab_results.withColumn("reading", nan_to_null(reading)).dropna(
        subset="reading"
    )
    quartiles = F.percentile_approx(
        "reading", list(QUARTILES.values()), int(1 / RANK_ERROR)
    )
    return readings.groupBy("test_type", "lab_id").agg(
        F.count("*").alias("reading_count"),
        F.min("reading").alias("minimum"),
        F.max("reading").alias("maximum"),
        F.mean("reading").alias("mean"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
    )


def _has_uncoded_vaccine() -> Column:
    return F.col("is_valid") & (F.col("vaccine_type") == UNKNOWN_VACCINE)


def _parse_statistics(entries: Iterable[Mapping[str, str]]) -> list[Statistic]:
    return [Statistic(**entry) for entry in entries]
