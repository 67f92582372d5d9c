import io
import struct
from pathlib import Path

import pytest
import zstandard

from panelwright.llm.warc import read_archives, resolve_revisits, write_archives
from panelwright.llm.warc_format import DICTIONARY_MAGIC, WarcError, read_records
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import (
    collect_by_key,
    parse_utc_timestamp,
    collect_records,
    collect_sorted_rows,
    create_df,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic test record. The corruptions applied to it below are also synthetic.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
    b"WARC-Target-URI:\r\n http://a.example/\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def read_payloads_or_errors(content: bytes, limit: int = 10_000) -> list:
    records = read_records(io.BytesIO(content), limit)
    return [
        str(record) if isinstance(record, WarcError) else record.payload
        for _, _, record in records
    ]


@pytest.mark.parametrize("compressed", [False, True])
def test_reads_dictionary_from_first_frame(compressed):
    dictionary = zstandard.train_dictionary(
        2_000, [RECORD + generate_text(n, 30).encode() for n in range(100)]
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compressed
        else dictionary.as_bytes()
    )
    extension = struct.pack("<II", 0x184D2A50, 3) + b"any"
    assert (
        read_payloads_or_errors(
            struct.pack("<II", 0x184D2A5D, len(dict_bytes))
            + dict_bytes
            + frame
            + extension
            + frame
        )
        == [b"hello"] * 2
    )
    assert read_payloads_or_errors(frame) != [b"hello"]


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"WARC/9.0", "unknown version line"),
        (b"Length: 5", b"Length: 4", "content-length does not match the block"),
        (b"Length: 5", b"Length: 6", "content-length does not match the block"),
        (b"Length: 5", b"Length: -5", "malformed content-length"),
        (b"Length: 5", b"Length: 5\r\nContent-Length: 5", "malformed content-length"),
        (
            b"hello\r\n\r\n",
            b"hello\r\n\r\n" + RECORD,
            "content-length does not match the block",
        ),
        (b"WARC-Date", b"Other-Date", "missing warc-date"),
        (b"WARC-Target-URI", b"Other", "missing warc-target-uri"),
        (b"2024-05-06T", b"6 May 2024 ", "malformed warc-date"),
        (b"warc-type:", b"warc type", "malformed header line"),
        (b"hello", b"jello", "warc-block-digest does not match"),
    ],
)
def test_invalid_record_is_reported_without_affecting_adjacent_records(old, new, error):
    assert read_payloads_or_errors(
        ZSTD_FRAME + zstandard.compress(RECORD.replace(old, new)) + ZSTD_FRAME
    ) == [b"hello", error, b"hello"]


def test_reading_resumes_after_corruption():
    assert read_payloads_or_errors(
        ZSTD_FRAME + b"x" * 65_535 + ZSTD_FRAME + ZSTD_FRAME[:-9]
    ) == [
        b"hello",
        "not a Zstandard frame",
        b"hello",
        "truncated frame",
    ]
    assert read_payloads_or_errors(ZSTD_FRAME, limit=20) == ["record too large"]
    for offset in range(len(ZSTD_FRAME)):
        *errors, last = read_payloads_or_errors(
            ZSTD_FRAME[:offset]
            + bytes([ZSTD_FRAME[offset] ^ 0xFF])
            + ZSTD_FRAME[offset + 1 :]
            + ZSTD_FRAME
        )
        assert last == b"hello" and len(errors) == 1 and isinstance(errors[0], str)


def test_round_trip_preserves_pages(spark, tmp_path):
    htmls = [f"<p>\xe9\r\n\r\n{generate_text(n % 150, 80)}</p>" for n in range(200)] + [
        None,
        "",
        "x" * 5_000_000,
    ]
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://a.example/{n}", html) for n, html in enumerate(htmls)],
    ).repartition(2)
    archives = collect_by_key(
        write_archives(pages, str(tmp_path / "a b")), "archive", "records"
    )
    assert sum(archives.values()) == len(htmls)
    assert all(
        Path(name.removeprefix("file:")).read_bytes().startswith(DICTIONARY_MAGIC)
        for name in archives
    )

    records = read_archives(spark, str(tmp_path))
    assert records.where("record_type = 'revisit' AND payload_bytes > 0").count() == 0
    actual = collect_by_key(
        resolve_revisits(records), "page_id", "payload", "record_type", "refers_to"
    )
    last_id_by_html = {html or "": n for n, html in enumerate(htmls)}
    for n, html in enumerate(html or "" for html in htmls):
        expected_fields = (
            ("response", None)
            if last_id_by_html[html] == n
            else ("revisit", str(last_id_by_html[html]))
        )
        assert actual[str(n)] == (html.encode(), *expected_fields)
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path / "a b"))


def test_handles_nulls_ties_small_payloads_and_conflicting_columns(spark, tmp_path):
    rows = [
        (2, None, "same"),
        (2, None, "same"),
        (None, "a b\r\nX: y", "same"),
        (3, "u", "ab"),
        (4, "u", "ab"),
    ]
    pages = create_df(
        spark,
        f"{PAGES_SCHEMA}, seen timestamp",
        [(*row, parse_utc_timestamp("2024-05-06 07:08:09")) for row in rows],
    )
    write_archives(
        add_conflicting_columns(pages, "page", "payload"),
        str(tmp_path),
        fetched_at="seen",
        min_revisit_bytes=3,
    )
    records = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(
        records, "page_id", "url", "record_type", "refers_to", "payload_bytes"
    ) == [
        ("2", "about:blank", "response", None, 4),
        ("2", "about:blank", "response", None, 4),
        ("3", "u", "response", None, 2),
        ("4", "u", "response", None, 2),
        (None, "a%20b%0D%0AX:%20y", "revisit", "2", 4),
    ]
    assert {
        dict(record["fields"])["warc-date"] for record in collect_records(records)
    } == {"2024-05-06T07:08:09Z"}


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(ZSTD_FRAME + ZSTD_FRAME[:20])
    with pytest.raises(Exception, match=f"at byte {len(ZSTD_FRAME)}: truncated frame"):
        read_archives(spark, str(tmp_path)).collect()
    actual = collect_sorted_rows(
        read_archives(spark, str(tmp_path), strict=False), "offset", "url", "error"
    )
    assert actual == [
        (0, "http://a.example/", None),
        (len(ZSTD_FRAME), None, "truncated frame"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path)).collect()
        == []
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []
