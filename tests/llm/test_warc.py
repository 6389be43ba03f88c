"""Round-trip tests for WARC files, using synthetic pages and archives, some deliberately corrupted."""

import gzip
import re
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

from meterwash.llm import queries, warc
from tests.llm.support import with_colliding_columns
from tests.support import assert_same_rows, collect_dicts, collect_tuples

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
# Each entry is (page, expected record type, ID of the page it refers to).
PAGES = [
    ((1, "http://example.com/1", WARC_LIKE_PAYLOAD), "revisit", 3),
    ((None, "http://example.com/2", WARC_LIKE_PAYLOAD), "revisit", 3),
    *[
        (
            (3, "http://example.com/a b\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
            "response",
            None,
        )
    ]
    * 2,
    ((4, None, None), "revisit", 5),
    ((5, "", ""), "response", None),
    ((-6, "http://example.com/字", "long " * 1_000_000), "response", None),
    ((None, None, "alone"), "response", None),
    *(
        ((page_id, "http://example.com/", "copy"), "revisit", 40)
        for page_id in range(10, 40)
    ),
    ((40, "http://example.com/", "copy"), "response", None),
]


def make_pages_df(spark, pages):
    return with_colliding_columns(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")
    )


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def read_gzip_members(spark, directory: Path) -> list[bytes]:
    """Decompress each record independently, using its byte range from the sidecar index."""
    index = sorted(
        collect_tuples(
            warc.read_index(spark, str(directory)).select("archive", "offset", "length")
        )
    )
    return [
        gzip.decompress(to_local_path(archive).read_bytes()[offset : offset + length])
        for archive, offset, length in index
    ]


def size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), b32encode(sha1(payload).digest()).decode()


def test_edge_case_pages_round_trip_through_write_normalize_and_read(
    spark, tmp_path, either_size
):
    pages_df = make_pages_df(spark, [page for page, *_ in PAGES])
    archives_df = warc.write_archives(pages_df, f"{tmp_path}/a b", archive_bytes=2000)
    for _ in range(2):
        report = collect_dicts(
            warc.normalize_archives(archives_df, str(tmp_path / "out"))
        )
    assert len(report) > 4 and {row["error"] for row in report} == {None}

    records = read_gzip_members(spark, tmp_path / "out")
    sources = (
        to_local_path(row["source"])
        for row in sorted(report, key=lambda row: row["archive"])
    )
    assert b"".join(records) == b"".join(
        gzip.decompress(source.read_bytes()) for source in sources
    )
    responses = b"".join(
        record for record in records if b"WARC-Type: response" in record
    )
    assert all(
        b"WARC-Record-ID: " + id_ in responses
        for id_ in re.findall(b"Refers-To: (.*)", b"".join(records))
    )

    expected = [
        (
            page_id,
            record_type,
            refers_to,
            *size_and_digest(html),
            (html or "").encode() if record_type == "response" else None,
        )
        for (page_id, _, html), record_type, refers_to in PAGES
    ]
    assert_same_rows(
        collect_tuples(
            warc.read_pages(warc.read_index(spark, str(tmp_path / "out"))).drop("url")
        ),
        expected,
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "a", "é"), (2, "b", "é"), (3, "c", "x"), (4, "d", "x")]
    )
    warc.normalize_archives(
        warc.write_archives(pages_df, f"{tmp_path}/in", min_revisit_bytes=2),
        f"{tmp_path}/out",
    )
    assert collect_tuples(
        warc.read_index(spark, f"{tmp_path}/out")
        .filter("record_type = 'revisit'")
        .select("url")
    ) == [("a",)]


def test_normalizes_third_party_and_corrupted_archives(spark, tmp_path):
    warcinfo = (
        b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\ncontent-length: 4\r\n\r\na: b\r\n\r\n"
    )
    archives = {
        "plain": (warcinfo * 2, 2, False),
        "members cut anywhere": (
            gzip.compress(warcinfo[:20]) + gzip.compress(warcinfo[20:] + warcinfo),
            2,
            False,
        ),
        "empty": (b"", 0, False),
        "short block": (gzip.compress(warcinfo + warcinfo[:-6]), 1, True),
        "short stream": (gzip.compress(warcinfo * 3, 0)[:-30], 2, True),
        "junk": (gzip.compress(warcinfo + b"junk"), 1, True),
    }
    for name, (content, *_) in archives.items():
        (tmp_path / name).write_bytes(content)
    paths_df = spark.createDataFrame(
        [(None,), *((str(tmp_path / name),) for name in [*archives, "plain"])],
        "path string",
    )
    report = collect_dicts(warc.normalize_archives(paths_df, str(tmp_path / "out")))
    outcomes = [
        (to_local_path(row["source"]).name, row["n_records"], row["error"] is not None)
        for row in report
    ]
    assert_same_rows(
        outcomes, [(name, *outcome) for name, (_, *outcome) in archives.items()]
    )
    assert read_gzip_members(spark, tmp_path / "out") == [warcinfo] * 8


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.web_archives(spark, str(tmp_path)).isEmpty()


def test_web_archives_match_reference_on_sample_data(spark, small_dir):
    pages = sorted(
        collect_tuples(
            queries.read_table(spark, small_dir, "pages").select("page_id", "html")
        )
    )
    max_ids = {html: page_id for page_id, html in pages}
    expected = [
        (
            page_id,
            *size_and_digest(html),
            *(
                ("response", None)
                if max_ids[html] == page_id
                else ("revisit", max_ids[html])
            ),
        )
        for page_id, html in pages
    ]
    assert_same_rows(collect_tuples(queries.web_archives(spark, small_dir)), expected)
