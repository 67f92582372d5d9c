"""Read and write web archives as Zstandard-compressed WARC files.

Each task streams whole files one record at a time, so files may be of any size. They must be on a file system that
Arrow can open from every executor: a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelwright.filesystem import FileSystem, get_parent_dir
from panelwright.functions.columns import as_column
from panelwright.llm.frames import content_hash, left_join_lookup, prepare_workers, utf8
from panelwright.llm.warc_format import (
    Record,
    WarcError,
    build_dictionary_frame,
    format_record,
    read_records,
    sha1_base32,
)
from panelwright.scratch import materialise

SUFFIX = ".warc.zst"
MAX_RECORD_BYTES = 1 << 30

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

# The standard WARC profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    fetched_at: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per page to a new or empty folder, and return each ``archive`` with its ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest key is written as a
    response record and the rest as revisit records referring to it. Rows that tie for the largest key are all
    responses, and null keys sort first. Null HTML becomes an empty payload, a null or empty URL becomes
    ``about:blank``, and a missing fetch time defaults to the time of the call. Other columns are ignored, and empty
    input writes no files. Each file is written atomically, and a retried task overwrites its own file.
    """
    spark = prepare_workers(pages.sparkSession)
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = fs.qualified(fs.make_folder(folder))

    fetch_time = F.coalesce(
        *[as_column(fetched_at)] * bool(fetched_at), F.lit(datetime.now(UTC))
    )
    date = F.date_format(fetch_time, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    page = F.struct(
        as_column(key).alias("id"),
        as_column(url).cast("string").alias("url"),
        date.alias("date"),
    )
    captures = pages.select(
        page.alias("page"),
        utf8(html).alias("payload"),
        content_hash(utf8(html)).alias("content"),
    )
    eligible = captures.where(F.length("payload") >= min_revisit_bytes)
    payload_groups = eligible.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    )
    originals = materialise(payload_groups.where(F.col("pages") > 1).drop("pages"))

    page_schema = "struct<id: string, url: string, date: string>"
    revisit_target = F.when(
        ~F.col("page.id").eqNullSafe(F.col("original.id")), F.col("original")
    )
    records = left_join_lookup(captures, F.col("content"), originals, "content").select(
        F.col("page").cast(page_schema),
        revisit_target.cast(page_schema).alias("original"),
        "payload",
    )
    return materialise(
        records.mapInArrow(
            partial(_write_archive, folder=folder), "archive string, records long"
        )
    )


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files under a path, returning one ``RECORD_SCHEMA`` row per frame.

    The payload size and base32 SHA-1 describe the bytes stored in the record, which are empty for a revisit; see
    ``resolve_revisits``. A corrupt or oversized frame or an invalid record fails the job if ``strict``, and otherwise
    produces a row with only its location and an ``error``. Empty files and folders produce no rows.
    """
    reader = prepare_workers(spark).read.format("binaryFile")
    files = reader.load(
        path, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    ).select("path")
    return files.mapInArrow(
        partial(_read_files, strict=strict, limit=max_record_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add the response's ``page_id`` as ``refers_to``.

    These columns are null if the response is missing. The input is materialised first, so drop ``payload`` if only
    digests are needed.
    """
    materialised = materialise(records)
    payload_columns = [
        name
        for name in materialised.columns
        if name in ("payload", "payload_bytes", "payload_digest")
    ]
    responses = materialised.where(F.col("record_type") == "response").groupBy(
        "record_id"
    )
    originals = responses.agg(
        F.max(F.struct("page_id", *payload_columns)).alias("refers_to")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = left_join_lookup(
        materialised.where(is_revisit),
        F.col("refers_to_record"),
        originals,
        "record_id",
    )
    resolved = {name: F.col("refers_to")[name] for name in payload_columns} | {
        "refers_to": F.col("refers_to.page_id")
    }
    non_revisits = materialised.where(~is_revisit).drop("refers_to")
    return revisits.withColumns(resolved).unionByName(
        non_revisits, allowMissingColumns=True
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one file, with a compression dictionary trained on its first records."""
    records = (
        _format_page_record(**capture)
        for batch in batches
        for capture in batch.to_pylist()
    )
    if not (
        first_batch := next(
            _batch_by_bytes(
                ((len(record), record) for record in records), _TRAINING_BYTES
            ),
            None,
        )
    ):
        return
    try:
        samples = [record[:_TRAINING_BYTES] for record in first_batch]
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        # Training fails with too few samples, and the format makes the dictionary optional.
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    archive = f"{folder}/part-{TaskContext.get().partitionId():05d}{SUFFIX}"
    fs, path = _resolve_filesystem(archive)
    temp_path = f"{get_parent_dir(path)}/.draft-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        if dictionary:
            stream.write(build_dictionary_frame(dictionary))
        for record in chain(first_batch, records):
            stream.write(compressor.compress(record))
            record_count += 1
    fs.move(temp_path, path)
    yield pa.record_batch({"archive": [archive], "records": [record_count]})


def _format_page_record(page: dict, original: dict | None, payload: bytes) -> bytes:
    digest = sha1_base32(payload)

    def build_target_uri(capture: dict) -> str:
        return quote(capture["url"] or "about:blank", _URI_PUNCTUATION)

    def build_record_id(capture: dict) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr([*capture.values(), digest])).urn}>"
        )

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": page["date"],
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields["Page-ID"] = quote(page["id"])
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = build_target_uri(original)
        fields["WARC-Refers-To-Date"] = original["date"]
    return format_record(
        fields, _HTTP_HEADERS % len(payload) + (b"" if original else payload)
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool, limit: int
) -> Iterator[pa.RecordBatch]:
    def to_sized_row(
        archive: str, offset: int, stored_bytes: int, record: Record | WarcError
    ) -> tuple[int, dict]:
        location = {"archive": archive, "offset": offset, "stored_bytes": stored_bytes}
        if isinstance(record, WarcError):
            if strict:
                raise WarcError(f"{archive} at byte {offset}: {record}")
            return len(archive), location | {"error": str(record)}
        fields, _, payload = record
        return stored_bytes + len(payload), location | record._asdict() | {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to_record": fields.get("warc-refers-to"),
            "url": fields.get("warc-target-uri"),
            "page_id": fields.get("page-id") and unquote(fields["page-id"]),
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
        }

    for archive in (name for batch in batches for name in batch["path"].to_pylist()):
        fs, path = _resolve_filesystem(archive)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
            for rows in _batch_by_bytes(
                (
                    to_sized_row(archive, *frame)
                    for frame in read_records(stream, limit)
                ),
                _BATCH_BYTES,
            ):
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _batch_by_bytes(
    sized_items: Iterable[tuple[int, object]], max_bytes: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its size reaches or exceeds ``max_bytes``."""
    batch, batch_bytes = [], 0
    for size, item in sized_items:
        batch.append(item)
        if (batch_bytes := batch_bytes + size) >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _resolve_filesystem(hadoop_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = hadoop_path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
