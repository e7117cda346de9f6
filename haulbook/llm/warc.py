"""Write web pages to WARC archives with payload deduplication, and read archives in parallel splits.

A task that starts in the middle of a file cannot distinguish a record from a payload that looks like one, so
reading takes three steps. First, tasks report every candidate record with the offset at which its chain of
successors exits the split. Next, pointer jumping from the start of each file keeps only the reachable candidates,
at most one per split. Finally, each task reads the actual records from those offsets.

Tasks open files through pyarrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

import hashlib
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from math import ceil
from string import punctuation
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from haulbook.llm.columns import text_or_empty
from haulbook.llm.row_batches import map_rows
from haulbook.llm.warc_records import (
    BLANK_LINE,
    ArchiveReader,
    Record,
    encode_record,
    parse_fields,
)
from haulbook.operators.joins import lookup
from haulbook.sources.paths import SharedPath
from haulbook.sources.scratch import materialize
from haulbook.sources.task_files import BUFFER_BYTES, locate, new_file

SPLIT_BYTES = 32 << 20
DAMAGED = "damaged"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, page_id bigint, refers_to bigint, url string, "
    "payload binary, payload_bytes bigint, payload_digest string"
)

_MIN_SPLITS = 4
"""Minimum number of splits for the largest file, to avoid a straggler task that reads all of it."""


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive `pages` (page_id, url, html) in a new or empty `folder`, and return each file's `path` and `records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a
    response record, and the others become revisit records that refer to it. Each task writes one file and renames
    it on completion, so failed or duplicate task attempts are safe. Set `gzip_level` to None to disable compression.

    A null html is written as empty, and a null url as `about:blank`. Every row produces a record. Rows tied for
    the lowest id are all responses; null ids sort last. Payloads are never truncated, other columns are ignored,
    and an empty DataFrame produces no files.
    """
    output_path = SharedPath(pages.sparkSession, folder)
    if output_path.child_names():
        raise FileExistsError(f"{output_path.uri} is not empty")
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    by_digest = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    with_originals = lookup(
        hashed_pages, originals.drop("pages"), ["digest"], spread_by="page_id, url"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, output_path.uri, date, gzip_level)
    output_rows = with_originals.select(
        "page_id", "url", "payload", "digest", "original"
    )
    return materialize(
        map_rows(output_rows, write_partition, "path string, records bigint")
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files in `folder` into a DataFrame with `RECORD_SCHEMA`.

    `payload` is the content block without its HTTP header, and `payload_digest` is its base32-encoded SHA-1.
    Revisit records have no payload and report the size and digest from their headers. If a file's record chain
    is corrupt, a single row of type `damaged` reports the offset, and the rest of that file is skipped.

    By default, `split_bytes` is small enough to give every core a split, and is capped at `SPLIT_BYTES`.
    """
    if not SharedPath(spark, folder).child_names():
        return spark.createDataFrame([], RECORD_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    num_files, total_size, max_size = (
        files.where("length > 0")
        .selectExpr("count(*)", "sum(length)", "max(length)")
        .first()
    )
    if not num_files:
        return spark.createDataFrame([], RECORD_SCHEMA)
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = split_bytes or min(
        SPLIT_BYTES, ceil(max_size / _MIN_SPLITS), ceil(total_size / num_cores)
    )
    splits = files.where("length > 0").selectExpr(
        "path", "length", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS offset"
    )

    def repartition_splits(start_offsets: DataFrame) -> DataFrame:
        end_expr = f"least(length, (offset div {split_bytes} + 1) * {split_bytes})"
        num_tasks = max(
            ceil(total_size / SPLIT_BYTES),
            min(num_files, _MIN_SPLITS * num_cores),
            num_cores,
        )
        return start_offsets.repartition(num_tasks, "path", "offset").selectExpr(
            "path", "length", "offset", end_expr
        )

    jumps = materialize(
        map_rows(
            repartition_splits(splits),
            _scan_splits,
            "path string, offset bigint, target bigint",
        )
    )
    entries = _find_reachable_offsets(
        splits.where("offset = 0"), jumps, steps=(max_size - 1) // split_bytes
    )
    return map_rows(repartition_splits(entries), _read_splits, RECORD_SCHEMA)


def _find_reachable_offsets(
    roots: DataFrame, jumps: DataFrame, steps: int
) -> DataFrame:
    """Find the in-file offsets reachable from `roots` in up to `steps` jumps. Each pass doubles the jump distance."""

    def follow_jumps(df: DataFrame, offset_col: str) -> DataFrame:
        joined = df.join(
            jumps.toDF("path", offset_col, "onward").hint("merge"), ["path", offset_col]
        )
        return joined.withColumn(offset_col, col("onward")).select(*df.columns)

    reachable = roots
    for iteration in range(steps.bit_length()):
        if iteration:
            targets = jumps.select("path", col("target").alias("offset")).union(
                reachable.select("path", "offset")
            )
            jumps = materialize(
                follow_jumps(
                    jumps.join(targets.hint("merge"), ["path", "offset"], "left_semi"),
                    "target",
                )
            )
        reachable = materialize(
            reachable.union(follow_jumps(reachable, "offset").where("offset < length"))
        )
    return reachable


def _scan_splits(splits: Iterable[tuple]) -> Iterator[tuple]:
    for path, length, start, end in splits:
        with _open_archive(path, length) as archive:
            targets = dict(archive.candidates(start, end))
        for offset in reversed(targets):
            targets[offset] = targets.get(targets[offset], targets[offset])
        yield from (
            (path, offset, target)
            for offset, target in targets.items()
            if target >= end
        )


def _read_splits(entries: Iterable[tuple]) -> Iterator[tuple]:
    for path, length, offset, end in entries:
        with _open_archive(path, length) as archive:
            while offset < end and (parsed := archive.read(offset)):
                yield path, offset, *_record_to_row(parsed[0])
                offset = parsed[1]
        if offset < end:
            yield path, offset, DAMAGED, *[None] * 6


def _record_to_row(record: Record) -> tuple:
    def parse_int64(text: str | None) -> int | None:
        return (
            int(text)
            if re.fullmatch("-?[0-9]{1,19}", text or "")
            and -(2**63) <= int(text) < 2**63
            else None
        )

    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    record_type = fields.get("warc-type")
    size = len(payload)
    digest = _sha1(payload)
    if record_type == "revisit":
        size = parse_int64(parse_fields(http_header).get("content-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    page_ids = parse_int64(fields.get("page-id")), parse_int64(
        fields.get("refers-to-page-id")
    )
    return record_type, *page_ids, fields.get("warc-target-uri"), payload, size, digest


def _write_file(
    folder: str, date: str, gzip_level: int | None, pages: Iterator[tuple]
) -> Iterator[tuple]:
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():05}.warc" + (
        "" if gzip_level is None else ".gz"
    )
    num_records = 0
    with new_file(f"{folder}/{file_name}") as file:
        for page in chain([first_page], pages):
            file.write(encode_record(*_build_page_record(date, *page), gzip_level))
            num_records += 1
    yield f"{folder}/{file_name}", num_records


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original_id: int | None,
) -> tuple[dict[str, object], bytes]:
    def make_urn(record_page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {record_page_id} {digest.hex()}')}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id in (None, page_id):
        return fields, header + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_urn(original_id),
        "Refers-To-Page-ID": original_id,
    }
    return fields | {"WARC-Type": "revisit"} | revisit_fields, header


def _sha1(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


@contextmanager
def _open_archive(path: str, length: int) -> Iterator[ArchiveReader]:
    filesystem, file_path = locate(path)
    with io.BufferedReader(filesystem.open_input_file(file_path), BUFFER_BYTES) as file:
        yield ArchiveReader(file, length)
