"""Streaming ingestion of submission files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelwright.sources.intake import (
    ERROR_TABLE,
    LEDGER_TABLE,
    build_error_entries,
    ledger_entries,
)
from panelwright.sources.submissions import SUBMISSIONS, explode_answers
from panelwright.sources.warehouse import Warehouse
from panelwright.streaming.batches import start

ANSWERS_TABLE = "submission_answers"
FILES_TABLE = "submission_answers_files"


def follow_submissions(
    lines: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Append the answers from incoming forms to ``submission_answers`` and log each file as loaded or invalid."""

    def process_batch(files: DataFrame, batch_id: int) -> None:
        batch_name = f"{ANSWERS_TABLE}-{batch_id}"
        outputs = {
            ANSWERS_TABLE: explode_answers(SUBMISSIONS.records(files)),
            FILES_TABLE: SUBMISSIONS.check(files),
        }
        answers, validation_results = warehouse.append_all(outputs, batch=batch_name)
        logs = {
            LEDGER_TABLE: ledger_entries(
                validation_results, answers, ANSWERS_TABLE, batch_id
            ),
            ERROR_TABLE: build_error_entries(validation_results, batch_id),
        }
        warehouse.append_all(logs, batch=batch_name)

    return start(lines, warehouse, ANSWERS_TABLE, process_batch, every=every)
