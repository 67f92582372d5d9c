"""Match swab results to responses as both streams arrive.

Either side can be arbitrarily late, so state can never expire. A stream-stream join would keep every row in its state
store, with all rows for a heavily reused barcode in one partition. Instead, incoming rows are written to files, and
each micro-batch is matched against them with batch joins, which can broadcast a small batch and split a hot key.

Rows are partitioned into periods as long as a swab's shelf life, so matches fall in the same or an adjacent period.
A micro-batch reads only those partitions: one very late row adds three periods, not all the months in between.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwright.functions.dates import to_day, add_days
from panelwright.operators.joins import join_lookup
from panelwright.operators.unions import union_all
from panelwright.plans.laboratory import SHELF_LIFE_DAYS, results_of
from panelwright.sources.warehouse import Warehouse
from panelwright.streaming.batches import start
from panelwright.streaming.periods import PeriodStore

ARRIVALS_STORE = "swab_arrivals"
MATCHES_TABLE = "swab_matches"

_SAMPLE_COLUMNS = ("row_id", "participant_id", "barcode", "samples_taken_datetime")
_RESULT_COLUMNS = ("barcode", "received_at", "swab_result")
_TIMES = ("samples_taken_datetime", "received_at")


def follow_swabs(
    responses: DataFrame,
    lab_results: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
    compact_every: int = PeriodStore.compact_every,
) -> StreamingQuery:
    """Join samples to results received within their shelf life and append each pair to ``swab_matches`` exactly once."""
    samples = responses.withColumnRenamed("swab_barcode", "barcode").select(
        *_SAMPLE_COLUMNS
    )
    results = results_of(lab_results, "swab").select(*_RESULT_COLUMNS)
    arrivals = union_all(
        [
            samples.dropna(subset=["barcode", "samples_taken_datetime"]),
            results.dropna(subset=["barcode", "received_at"]),
        ]
    )
    epoch_day = F.unix_date(to_day(F.coalesce(*_TIMES)))
    arrivals = arrivals.withColumn(
        "period", F.floor(epoch_day / SHELF_LIFE_DAYS["swab"])
    )
    store = PeriodStore(warehouse, ARRIVALS_STORE, arrivals.schema, compact_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods = {
            row.period
            for row in batch_df.persist().select("period").distinct().collect()
        }
        try:
            store.add(batch_df, periods, batch_id)
            history_df = store.read(
                {period + offset for period in periods for offset in (-1, 0, 1)},
                batch_id,
            )
            matches = _join_samples_to_results(
                batch_df, batch_df.unionByName(history_df)
            ).unionByName(_join_samples_to_results(history_df, batch_df))
            warehouse.append(MATCHES_TABLE, matches, batch=batch_id)
        finally:
            batch_df.unpersist()

    return start(arrivals, warehouse, MATCHES_TABLE, process_batch, every=every)


def _join_samples_to_results(
    sample_source_df: DataFrame, result_source_df: DataFrame
) -> DataFrame:
    taken_at = F.col("samples_taken_datetime")
    received_at = F.col("received_at")
    samples = sample_source_df.where(taken_at.isNotNull()).select(*_SAMPLE_COLUMNS)
    results = result_source_df.where(received_at.isNotNull()).select(*_RESULT_COLUMNS)
    within_shelf_life = received_at.between(
        taken_at, add_days(taken_at, SHELF_LIFE_DAYS["swab"])
    )
    return join_lookup(
        samples, results, "barcode", how="inner", where=within_shelf_life
    ).drop("samples_taken_datetime")
