"""Reports that run each corpus operator on a full table in a data directory and return one narrow row per row or piece.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.filesystem import FileSystem
from panelwright.llm import warc
from panelwright.llm.decontamination import find_contamination
from panelwright.llm.frames import content_hash, utf8
from panelwright.llm.language import identify_languages, train_language_models
from panelwright.llm.licenses import scan_licenses
from panelwright.llm.packing import tokenize_into_pieces, pack_pieces
from panelwright.llm.sharding import assign_shards
from panelwright.llm.text_duplicates import classify_duplicates
from panelwright.llm.toxicity import score_toxicity, train_toxicity
from panelwright.llm.vector_duplicates import cluster_vectors
from panelwright.scratch import materialise, scratch_path
from panelwright.sources.tables import Tables

NUM_SHARDS = 24
_ROW_GROUP_BYTES = 128 << 20

# The licence report counts every occurrence of these licence names.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def held_out() -> Column:
    """Flag the deterministic 25% of documents that are excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def read_documents(tables: Tables) -> DataFrame:
    """Read ``documents``. A single small file may have only one row group, so it is repartitioned across all cores."""
    docs = tables["documents"]
    path = tables.path("documents")
    if (
        len(docs.inputFiles()) == 1
        and FileSystem(tables.spark, path).size(path) <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(tables.spark.sparkContext.defaultParallelism)
    return docs


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences."""
    tables = Tables(spark, data_dir)
    model = train_toxicity(tables["documents"], tables["labels"].where(~held_out()))
    scored = score_toxicity(read_documents(tables), model)
    return scored.select("doc_id", held_out(), "score", "predicted", "offending")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(read_documents(Tables(spark, data_dir)))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 24 shards of nearly equal byte size, keeping identical texts in the same shard.

    A document's size is the byte length of its text (0 for null) plus 8 bytes for its id. The ``law`` column records
    that shards are balanced by bytes. This assignment is not stable when a shard is added, so ``grown_shard`` is null.
    """
    text = utf8("text")
    doc_metadata = Tables(spark, data_dir)["documents"].select(
        "doc_id",
        (F.length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        content_hash(text).alias("text_key"),
    )
    sharded = assign_shards(
        materialise(doc_metadata), NUM_SHARDS, group="text_key", size="size"
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and report each page's record."""
    pages = Tables(spark, data_dir)["pages"]
    output_dir = archive_dir or scratch_path(spark)
    warc.write_archives(pages, output_dir)
    report_cols = ["payload_bytes", "payload_digest", "record_type"]
    records = warc.read_archives(spark, output_dir).select(
        "page_id", *report_cols, "record_id", "refers_to_record"
    )
    page_id, refers_to = (
        F.col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    return warc.resolve_revisits(records).select(page_id, *report_cols, refers_to)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document names or quotes, and count the occurrences of ``BASE_PHRASES``.

    ``score`` is the highest span score, or 0 if nothing matches.
    """
    spans = F.col("licenses")
    base_spans = F.filter(spans, lambda span: span.template.isin(*BASE_PHRASES))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_documents(Tables(spark, data_dir))).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["score"]), F.lit(0.0)).alias("score"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a class of exact and near duplicates, and flag each class's representative."""
    classified = classify_duplicates(read_documents(Tables(spark, data_dir)))
    is_representative = F.col("class_id").eqNullSafe(F.col("doc_id")).alias("kept")
    return classified.select("doc_id", "class_id", "class_size", is_representative)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.9, and flag each connected component's representative."""
    return cluster_vectors(Tables(spark, data_dir)["embeddings"]).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text alone."""
    docs = read_documents(Tables(spark, data_dir))
    predictions = identify_languages(
        docs, train_language_models(docs.where(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "code_bits")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram, and hash the matching item ids."""
    tables = Tables(spark, data_dir)
    return find_contamination(read_documents(tables), tables["benchmark"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
