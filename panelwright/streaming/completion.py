"""Incrementally update completion counts as responses arrive.

Every form seen is kept in streaming state, and each micro-batch adds its new forms to the stored counts. Deduplication
uses an aggregation rather than ``dropDuplicates``, which would shuffle all duplicates of a form to a single task.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwright.functions.dates import period_start
from panelwright.plans.completion import MEASURES, PERIOD_DAYS
from panelwright.sources.warehouse import Warehouse
from panelwright.streaming.batches import start_update_stream

COUNTS_TABLE = "completion_counts"

# Reporting periods are anchored to the day the first web forms were sent, and extend both before and after it.
FIRST_PERIOD = date(2022, 7, 5)

# Deduplication key: rows that match on these columns are repeat deliveries of the same form.
FORM_COLUMNS = ("visit_id", "visit_datetime", "completion_status", "form_language")


def add_to_counts(forms: DataFrame, previous_counts: DataFrame | None) -> DataFrame:
    """Count deduplicated forms per period and language, adding any previous counts."""
    status = F.col("completion_status")
    conditions = {
        "responses": F.lit(True),
        **{f"{name}_count": status == value for name, value in MEASURES.items()},
    }
    increments = forms.select(
        period_start("visit_datetime", F.lit(FIRST_PERIOD), PERIOD_DAYS).alias(
            "period_start"
        ),
        "form_language",
        *(
            condition.cast("bigint").alias(name)
            for name, condition in conditions.items()
        ),
    )
    combined_df = (
        increments
        if previous_counts is None
        else increments.unionByName(previous_counts)
    )
    return combined_df.groupBy("period_start", "form_language").agg(
        *(F.sum(name).alias(name) for name in conditions)
    )


def follow_completion(
    responses: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Overwrite ``completion_counts``, which has only a few rows per period, after each micro-batch."""
    # In a stream, current_timestamp() is the batch timestamp, which Spark logs and reuses if it replays the batch.
    timestamped_df = responses.dropna(
        subset=["visit_datetime", "completion_status"]
    ).withColumn("seen", F.current_timestamp())
    forms = timestamped_df.groupBy(*FORM_COLUMNS).agg(
        (F.min("seen") == F.max("seen")).alias("is_new")
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        counts = add_to_counts(
            updates_df.where("is_new"), warehouse.read_if_exists(COUNTS_TABLE)
        )
        warehouse.overwrite(COUNTS_TABLE, counts, batch=batch_id)

    return start_update_stream(forms, warehouse, COUNTS_TABLE, write_batch, every=every)
