import gzip
import hashlib
from base64 import b32encode
from unittest.mock import patch

import pytest

from haulbook.llm import queries, warc
from haulbook.llm.warc import read_warc, write_warc
from haulbook.llm.warc_records import encode_record
from tests.llm.corpus import (
    assert_same_rows,
    generate_prose,
    read_sample_table,
    to_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def compute_expected_report(
    pages: list[tuple], min_revisit_bytes: int = 0
) -> list[tuple]:
    report = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        original_id = (
            min(matching_ids, default=page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        report.append(
            (
                page_id,
                len(payload),
                b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return report


def test_query_matches_brute_force(spark, data_dir):
    pages = to_tuples(read_sample_table(data_dir, "pages"), "page_id", "url", "html")
    assert_same_rows(
        to_tuples(queries.archived_pages(spark, data_dir)),
        compute_expected_report(pages),
    )


@pytest.mark.parametrize(("gzip_level", "min_revisit_bytes"), [(None, 0), (1, 5)])
def test_round_trip_preserves_edge_case_pages_and_embedded_archives(
    spark, tmp_path, at_scale, gzip_level, min_revisit_bytes
):
    # Synthetic test data: WARC records embedded in payloads and a header injected through a URL.
    fake_record = encode_record(
        {"WARC-Type": "response", "Page-ID": 666}, b"forged", None
    ).decode()
    pages = [
        (n, f"https://example.org/{n}", generate_prose(n % 25, 40 + n % 25))
        for n in range(60)
    ]
    pages += [
        (70, None, None),
        (71, "", ""),
        (72, "https://example.org/é\r\nPage-ID: 666", fake_record * 150),
    ]
    pages += [
        (73, "a", (fake_record * 40).removesuffix("\r\n\r\n")),
        (74, "b", generate_prose("long", 9000)),
        pages[0],
        pages[30],
    ]
    pages += [(None, "c", pages[1][2]), (None, "d", "only here")]
    output_dir = str(tmp_path / "crawl 100%")
    pages_df = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages))
    assert to_tuples(
        write_warc(pages_df, output_dir, min_revisit_bytes, gzip_level), "sum(records)"
    ) == [(len(pages),)]

    records = read_warc(spark, output_dir, split_bytes=5000).toArrow()
    assert_same_rows(
        to_tuples(records, *REPORT_COLUMNS),
        compute_expected_report(pages, min_revisit_bytes),
    )
    assert set(records["payload"].to_pylist()) == {
        (html or "").encode() for *_, html in pages
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_reads_third_party_files_with_nested_gzip_members_or_truncated_records(
    spark, tmp_path
):
    def make_record(block: bytes) -> bytes:
        return (
            b"WARC/1.0\r\nwarc-type:\r\n resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
            % (len(block), block)
        )

    nested_members = gzip.compress(make_record(b"inner")) * 20
    (tmp_path / "nested.warc.gz").write_bytes(
        gzip.compress(make_record(nested_members), 0)
        + gzip.compress(make_record(b"last"))
    )
    # Deliberately truncate the file partway through its second record.
    (tmp_path / "cut.warc").write_bytes(
        make_record(b"whole") + make_record(b"x" * 900)[:-20]
    )
    expected = [
        ("resource", nested_members),
        ("resource", b"last"),
        ("resource", b"whole"),
        ("damaged", None),
    ]
    assert_same_rows(
        to_tuples(
            read_warc(spark, str(tmp_path), split_bytes=500), "record_type", "payload"
        ),
        expected,
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_reads_records_after_oversized_header(spark, tmp_path, gzip_level):
    uris = [
        "a",
        "x" * (17 << 20),
        *(generate_prose(n, 50).replace("\n", " ") for n in range(600)),
    ]
    records = (
        encode_record({"Page-ID": n, "WARC-Target-URI": uri}, b"", gzip_level)
        for n, uri in enumerate(uris)
    )
    (tmp_path / "huge.warc").write_bytes(b"".join(records))
    assert sorted(
        to_tuples(read_warc(spark, str(tmp_path)), "page_id", "length(url)")
    ) == list(enumerate(map(len, uris)))


def test_small_file_is_read_via_candidate_offset_chain(spark, tmp_path):
    (tmp_path / "small.warc").write_bytes(
        b"".join(encode_record({"Page-ID": n}, b"", None) for n in range(100))
    )
    with patch.object(warc, "_scan_splits", lambda splits: ()):
        assert read_warc(spark, str(tmp_path)).count() <= 26


def test_reads_all_records_across_many_splits(spark, tmp_path):
    archive = b"".join(encode_record({"Page-ID": n}, b"", None) for n in range(100))
    (tmp_path / "long.warc").write_bytes(archive)
    records_df = read_warc(spark, str(tmp_path), split_bytes=len(archive) // 15)
    assert sorted(to_tuples(records_df, "page_id")) == [(n,) for n in range(100)]


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "crawl")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "crawl")).collect() == []
