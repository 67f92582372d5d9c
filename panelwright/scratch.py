"""Store intermediate results in the shared directory so that they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from panelwright.filesystem import FileSystem
from panelwright.session import shared_folder


def scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the shared directory. Data written there is kept until the application exits."""
    parent_dir = f"{shared_folder(spark)}/panelwright"
    return f"{FileSystem(spark, parent_dir).temporary_folder(parent_dir)}/rows"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it with its lineage truncated.

    The result is stored as Parquet, so downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
