"""Streaming state that never expires, partitioned by period so each micro-batch reads only the periods it needs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.sources.warehouse import Warehouse

_WHOLE, _MORE = "whole", "more"


@dataclass(frozen=True)
class PeriodStore:
    """Stores rows by integer ``period`` as snapshots (``state/<name>/<period>/<batch>-whole``) and deltas (``-more``).

    A period consists of its latest snapshot plus later deltas. Once it has ``compact_every`` such directories, the next
    batch that writes to it compacts them into a new snapshot. A batch reads only earlier batches, so replays are
    idempotent.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    compact_every: int = 16

    def folders(self, period: int, before_batch: int) -> list[str]:
        period_dir = self.warehouse.path("state", self.name, str(period))
        names = [
            name
            for name in self.warehouse.files.names(period_dir)
            if int(name.partition("-")[0]) < before_batch
        ]
        last_snapshot_index = max(
            (i for i, name in enumerate(names) if name.endswith(_WHOLE)), default=0
        )
        return [f"{period_dir}/{name}" for name in names[last_snapshot_index:]]

    def read(self, periods: Iterable[int], before_batch: int) -> DataFrame:
        paths = [
            path for period in periods for path in self.folders(period, before_batch)
        ]
        return self.warehouse.spark.read.schema(self.schema).parquet(*paths)

    def add(self, df: DataFrame, periods: Iterable[int], batch: int) -> None:
        """Write a batch's rows. ``periods`` must be exactly the periods present in ``df``."""
        fs = self.warehouse.files
        root = self.warehouse.path("state", self.name)
        suffixes = {
            p: _WHOLE if len(self.folders(p, batch)) >= self.compact_every else _MORE
            for p in periods
        }
        df = df.unionByName(
            self.read(
                (period for period in suffixes if suffixes[period] == _WHOLE), batch
            )
        )
        staging_dir = f"{fs.temporary_folder(root)}/rows"
        df.withColumn("for", F.col("period")).hint(
            "rebalance", "for"
        ).write.partitionBy("for").parquet(staging_dir)
        for period, suffix in suffixes.items():
            if not fs.exists(
                target_dir := f"{fs.make_folder(f'{root}/{period}')}/{batch:010d}-{suffix}"
            ):
                fs.publish(f"{staging_dir}/for={period}", target_dir)
