"""Shared Spark helpers for the corpus operators: column naming, content hashing, joins and NumPy-based UDFs."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import panelwright
from panelwright.filesystem import FileSystem
from panelwright.functions.columns import as_column
from panelwright.llm.arrays import iter_chunks
from panelwright.scratch import scratch_path
from panelwright.session import configure_session, set_defaults

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 20
BLOOM_FILTER_WORDS = 1 << 21
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Takes an array of texts and returns one array per output column, each with one value per text.
Measure = Callable[[pa.Array], Sequence[np.ndarray | pa.Array]]

_prepared_contexts: weakref.WeakSet = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Configure the session and ship this package to its Python workers, so they do not need it installed."""
    set_defaults(configure_session(spark), ARROW_SETTINGS)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            package_dir = Path(panelwright.__file__).parent
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{scratch_path(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
            fs = FileSystem(spark, path)
            fs.write_bytes(path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(fs.qualified(path))
            _prepared_contexts.add(spark.sparkContext)
    return spark


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def utf8(text_col: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating nulls as empty."""
    return F.coalesce(as_column(text_col), F.lit("")).cast("binary")


def content_hash(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256 hash, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def nest_row_with_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Return ``row, text``, nesting each input row in a struct to avoid name collisions with columns added later."""
    return df.select(F.struct("*").alias("row"), as_column(text_col).alias("text"))


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any existing columns with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)


def left_join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join the non-key columns of ``lookup``, whose keys must be unique. Unmatched rows get nulls.

    The null-safe join condition forces a new shuffle of both sides, the plan shape Spark needs to split a skewed key.
    """
    left_key, right_key, values = (
        unique_column_name(df, base) for base in ("own_key", "their_key", "found")
    )
    right = lookup.select(
        F.col(lookup_key).alias(right_key),
        F.struct(*lookup.drop(lookup_key).columns).alias(values),
    )
    joined = df.withColumn(left_key, key).join(
        right, F.col(left_key).eqNullSafe(F.col(right_key)), "left"
    )
    return flatten_struct(joined.drop(left_key, right_key), values)


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against the single-column DataFrame ``keys``.

    Only the possible matches then need a shuffle for an exact join. The Bloom filter is a broadcast bitmap of at most
    ``BLOOM_FILTER_WORDS`` 64-bit words regardless of the number of keys; more keys only raise the false positive rate.
    """
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")

    def hash_to_bit(value: Column) -> tuple[Column, Column]:
        bit_idx = F.pmod(F.xxhash64(value), F.lit(64 * BLOOM_FILTER_WORDS))
        return F.shiftright(bit_idx, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
        )

    (probe_word, probe_mask), (build_word, build_mask) = hash_to_bit(key), hash_to_bit(
        keys[0]
    )
    bitmap = keys.groupBy(build_word.alias(word_col)).agg(
        F.bit_or(build_mask).alias(bits_col)
    )
    joined = df.join(F.broadcast(bitmap), probe_word == F.col(word_col), "left")
    might_match = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(probe_mask) != 0
    return joined.where(might_match).drop(word_col, bits_col), joined.where(
        ~might_match
    ).drop(word_col, bits_col)


def rank_within_key(
    df: DataFrame,
    key: str,
    id_cols: Sequence[Column],
    rank_col: str,
    tiebreakers: Iterable[Column] = (),
) -> DataFrame:
    """Assign consecutive zero-based ranks within each key, ordered by a hash of ``id_cols``.

    Rows are bucketed by the leading bits of the hash to avoid moving all of a key's rows to one partition. Each bucket
    is numbered independently and offset by the sizes of the preceding buckets, so the ranks do not depend on the number
    of buckets. Keys must not be null.
    """
    row_hash, bucket, offset = (
        unique_column_name(df, base) for base in ("draw", "slice", "before")
    )
    num_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    bucketed = df.withColumn(row_hash, F.xxhash64(*id_cols)).withColumn(
        bucket, F.shiftright(row_hash, 64 - num_bits)
    )
    cumsum = F.sum(offset).over(Window.partitionBy(key).orderBy(bucket))
    offsets = (
        bucketed.groupBy(key, bucket)
        .agg(F.count("*").alias(offset))
        .withColumn(offset, cumsum - F.col(offset))
    )
    row_number = F.row_number().over(
        Window.partitionBy(key, bucket).orderBy(row_hash, *tiebreakers)
    )
    ranked = bucketed.withColumn(rank_col, row_number).join(offsets, [key, bucket])
    return ranked.select(
        *map(as_column, df.drop(rank_col).columns),
        (F.col(rank_col) + F.col(offset) - 1).alias(rank_col),
    )


def map_text_chunks(
    df: DataFrame,
    text_col: str,
    schema_ddl: str,
    func: Measure,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole texts and add the columns declared in ``schema_ddl``, without a shuffle."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            pa.StructArray.from_arrays(func(chunk), schema.names)
            for chunk in iter_chunks(texts, chunk_bytes)
        )
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic, or Spark would evaluate it for a filter on its output and again for the projection.
    batch_udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    struct_col = unique_column_name(df, "measured")
    return flatten_struct(
        df.withColumn(struct_col, batch_udf(as_column(text_col).cast("string"))),
        struct_col,
    )
