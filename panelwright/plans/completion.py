"""Daily web form completion reports, by survey window and by fixed reporting period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.dates import elapsed, period_start
from panelwright.functions.rowwise import all_not_null
from panelwright.operators.aggregates import compute_global_aggregates
from panelwright.operators.joins import join_lookup
from panelwright.operators.timeline import VISITS
from panelwright.scratch import materialise
from panelwright.sources.tables import Tables
from panelwright.sources.warehouse import Warehouse

# The completion status that each measure counts.
MEASURES = {"full": "Completed", "partial": "Partially Completed"}

WINDOW_DAYS = 14
PERIOD_DAYS = 28


def invitations(responses: DataFrame) -> DataFrame:
    """Filter to responses with a non-null completion status and survey window."""
    return responses.where(
        all_not_null(["completion_status", "window_start", "window_end"])
    )


def daily_counts_by_window(
    responses: DataFrame, participants: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one row per segment, survey window and measure, with a count column per day, the total and its rate."""
    window_cols = ("window_start", "window_end")
    is_welsh = F.col("language_preference") == "Welsh"
    welsh_speakers = participants.where(is_welsh).select(
        "participant_id", F.lit("preferred Welsh").alias("preferred")
    )
    daily_counts = (
        join_lookup(invitations(responses), welsh_speakers, "participant_id")
        .groupBy(
            *window_cols,
            "preferred",
            F.when(F.col("form_language") == "Welsh", "submitted Welsh").alias(
                "submitted"
            ),
            (elapsed("window_start", VISITS.day) + 1).alias("day"),
        )
        .agg(*_completion_aggregates())
    )
    segments = F.explode(
        F.array_compact(F.array(F.lit("all"), "preferred", "submitted"))
    )
    unpivoted = daily_counts.withColumn("segment", segments).unpivot(
        ["segment", *window_cols, "day", "invited"], list(MEASURES), "measure", "forms"
    )
    pivoted = unpivoted.groupBy("segment", *window_cols, "measure").agg(
        *(
            F.sum(F.when(F.col("day") == day, F.col("forms")).otherwise(0)).alias(
                f"day_{day}"
            )
            for day in range(1, days + 1)
        ),
        F.sum("forms").alias("total"),
        F.sum("invited").alias("invited"),
    )
    return pivoted.withColumn("total_rate", F.try_divide("total", "invited"))


def daily_counts_by_period(responses: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Return one row per day of each period that has responses. Periods are anchored at the earliest window start."""
    by_day = invitations(responses).groupBy(VISITS.day.alias("day"))
    daily_counts = materialise(
        by_day.agg(
            *_completion_aggregates(), F.min("window_start").alias("first_window")
        )
    )
    (anchor_date,) = compute_global_aggregates(daily_counts, F.min("first_window"))
    dated_counts = daily_counts.dropna(subset="day")
    periods = dated_counts.groupBy(
        period_start("day", anchor_date, days).alias("period_start")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.struct(*MEASURES)))).alias(
            "by_day"
        ),
        F.sum("invited").alias("invited"),
    )
    date_spine = periods.withColumn(
        "day_number", F.explode(F.sequence(F.lit(1), F.lit(days)))
    )
    day_measures = F.col("by_day")[F.date_add("period_start", F.col("day_number") - 1)]
    counts = {
        measure: F.coalesce(day_measures[measure], F.lit(0)) for measure in MEASURES
    }
    return date_spine.select(
        "period_start",
        "day_number",
        *(count.alias(f"{measure}_count") for measure, count in counts.items()),
        *(
            F.try_divide(count, "invited").alias(f"{measure}_rate")
            for measure, count in counts.items()
        ),
    )


def completion_by_window(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily completion counts and rates per survey window, overall and for the Welsh-language segments."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    counts = warehouse.overwrite(
        "report_window_counts",
        daily_counts_by_window(tables.responses, tables["participants"]),
    )
    rates = {
        name: F.try_divide(name, "invited")
        for name in counts.columns
        if name.startswith("day_")
    }
    warehouse.overwrite("report_window_rates", counts.withColumns(rates).drop("total"))
    return counts


def completion_by_period(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily completion counts and rates for consecutive four-week periods."""
    report = daily_counts_by_period(Tables(spark, data_dir).responses)
    Warehouse(spark, warehouse_dir).overwrite_all(
        {
            f"report_period_{metric}s": report.select(
                "period_start",
                "day_number",
                *(f"{measure}_{metric}" for measure in MEASURES),
            )
            for metric in ("count", "rate")
        }
    )
    return report


def _completion_aggregates() -> list[Column]:
    counts = [
        F.count_if(F.col("completion_status") == status).alias(measure)
        for measure, status in MEASURES.items()
    ]
    return [*counts, F.count("participant_id").alias("invited")]
