"""Maintain one current row per participant from responses that may arrive out of order.

Each micro-batch appends new row versions for only the participants it updated; ``read_participant_state``
reads the latest version of each. The table is periodically compacted to drop outdated versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwright.operators import fills
from panelwright.operators.dedupe import keep_first
from panelwright.operators.timeline import VISITS
from panelwright.sources.warehouse import Warehouse
from panelwright.streaming.batches import start_update_stream

STATE_TABLE = "participant_state"
LATEST_ANSWERS = ("sex", "work_status", "job_title")


def participant_state(responses: DataFrame) -> DataFrame:
    """Aggregate each participant's visit statistics and latest answers from a batch or streaming DataFrame.

    Answers are ordered by visit time, so a late-arriving row for an old visit cannot overwrite a newer answer.
    """
    return (
        responses.dropna(subset=VISITS.person)
        .groupBy(VISITS.person)
        .agg(
            F.count("*").alias("response_count"),
            F.min(VISITS.time).alias("first_visit"),
            F.max(VISITS.time).alias("last_visit"),
            *(
                fills.newest(name, [VISITS.time, VISITS.row]).alias(name)
                for name in LATEST_ANSWERS
            ),
        )
    )


def follow_participants(
    responses: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
    compact_every: int = 50
) -> StreamingQuery:
    """Upsert participants into ``participant_state`` after each micro-batch."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            STATE_TABLE,
            updates_df.withColumn("version", F.lit(batch_id).cast("bigint")),
            batch=batch_id,
        )
        if (batch_id + 1) % compact_every == 0:
            warehouse.overwrite(STATE_TABLE, _read_latest_versions(warehouse))

    return start_update_stream(
        participant_state(responses), warehouse, STATE_TABLE, write_batch, every=every
    )


def read_participant_state(warehouse: Warehouse) -> DataFrame:
    """Read the state as of the last committed batch, one row per participant."""
    return _read_latest_versions(warehouse).drop("version")


def _read_latest_versions(warehouse: Warehouse) -> DataFrame:
    return keep_first(warehouse.read(STATE_TABLE), [VISITS.person], [F.desc("version")])
