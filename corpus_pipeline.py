"""Convert raw documents into packed training sequences in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All but the last preserve their input columns, regardless of name, and empty input gives empty output.
Every stage is checkpointed to Parquet, so losing an executor recomputes at most part of one stage.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.decontamination import remove_contamination
from panelwright.llm.frames import nest_row_with_text, unique_column_name
from panelwright.llm.language import identify_languages, train_language_models
from panelwright.llm.packing import tokenize_into_pieces, pack_pieces
from panelwright.llm.reports import held_out, read_documents
from panelwright.llm.text_duplicates import drop_duplicates
from panelwright.llm.toxicity import score_toxicity, train_toxicity
from panelwright.scratch import scratch_path
from panelwright.session import build_session
from panelwright.sources.tables import Tables

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop every document predicted to be toxic.

    Null and empty texts contain no toxic terms. Texts are never truncated, and duplicate rows get the same result.
    """
    model = train_toxicity(docs, Tables(spark, sf_dir)["labels"].where(~held_out()))
    return (
        score_toxicity(nest_row_with_text(docs), model)
        .where(F.col("predicted") == 0)
        .select("row.*")
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE`` in every language.

    Without language labels to train on, only the first two filters apply. Texts are never truncated, a 50/50 tie
    between two languages is kept, and duplicate rows get the same result.
    """
    models = train_language_models(docs.where(~held_out()))
    if not models.observed:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(nest_row_with_text(docs), models)
        .where(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one per group with the smallest ``doc_id``.

    Null and empty texts count as duplicates of each other. A null ID is kept only if its group has no non-null ID.
    Texts are never truncated.
    """
    return drop_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from texts and update ``n_chars``. Fully contaminated documents are dropped.

    Null, empty and clean texts are unchanged. The full text is always searched, and duplicate rows get the same result.
    """
    original_hash_col = unique_column_name(docs, "hash_before")
    cleaned = remove_contamination(
        docs.withColumn(original_hash_col, F.xxhash64("text")),
        Tables(spark, sf_dir)["benchmark"],
    )
    if "n_chars" in docs.columns:
        is_unchanged = F.xxhash64("text") == F.col(original_hash_col)
        cleaned = cleaned.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    return cleaned.drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence of at most 2,048 tokens.

    Null or empty text yields only the end token, long text is split into chunks, and duplicate rows are each packed.
    """
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage is written to a new directory named after it, under ``output_dir`` or, by default, shared scratch space.
    """
    docs = read_documents(Tables(spark, sf_dir))
    base_dir = output_dir or scratch_path(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
