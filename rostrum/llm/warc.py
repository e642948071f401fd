"""Write pages to WARC archives with revisit records for duplicate payloads, and read archives in parallel splits.

A WARC file has no index, and its magic bytes may also occur inside a payload, even as part of a complete embedded
archive. The reader therefore validates boundaries by following the record chain. Each task scans one split and emits
every candidate record with the offset of its successor. Pointer jumping from offset 0, first within each split and then
across splits, finds the true entry offset of each split. Only records reachable from those offsets are returned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha1,
    struct,
)

from rostrum.llm import warc_records as records
from rostrum.llm.files import new_file, open_file
from rostrum.llm.tasks import arrow_schema, map_batches, iter_slices
from rostrum.operators.bloom import bloom_left_join
from rostrum.operators.graph import traverse_chains
from rostrum.sources.filesystem import Folder
from rostrum.sources.workspace import (
    discard_materialized,
    materialize,
    materialize_counting,
)

# A revisit record itself takes a few hundred bytes, so smaller payloads are not worth deduplicating.
MIN_REVISIT_BYTES = 1000

SPLIT_BYTES = 16 * 1024 * 1024

DAMAGED = "damaged"

_BYTES_PER_BATCH = 4 * 1024 * 1024

_ARCHIVE_TYPE = pa.struct({"uri": pa.string(), "size": pa.int64()})

_RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, date string, url string, page_id bigint, "
    "refers_to string, refers_to_page_id bigint, payload_digest string, payload_bytes bigint, payload binary"
)

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = False,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new ``folder`` and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is the response
    and the others are revisits of it. Rows tied for the largest id are all responses, and null ids sort lowest. Null
    html becomes an empty payload, and a null or empty url is written as ``about:blank``. Other columns are ignored.

    Each task writes one archive, and the folder is committed atomically. Empty input produces an empty folder. Only
    digests and pages with duplicate payloads are shuffled.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", sha1("payload"))
    digest_groups = rows.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_groups = digest_groups.agg(
        F.max("page_id").alias("response_id"), count("*").alias("n")
    )
    canonical_ids, n_canonical = materialize_counting(
        digest_groups.filter("n > 1").drop("n")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with folder.parent.staging() as staging:
        staging.create()
        write_partition = partial(
            _write_archive, staging.uri, uuid.uuid4(), date, compress
        )
        counts = map_batches(
            bloom_left_join(rows, canonical_ids, "digest", n_canonical),
            write_partition,
            "n bigint",
        )
        n_records = counts.agg(F.sum("n")).first()[0] or 0
        staging.move_to(folder)
    discard_materialized(canonical_ids)
    return n_records


def read_archives(folder: Folder, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder``, including third-party ones, as one row per record.

    ``payload`` is the record block without its HTTP header, or null for a revisit. ``payload_digest`` (hex SHA-1)
    and ``payload_bytes`` describe the full payload in both cases. If the record chain breaks before EOF, a final row
    with ``record_type`` "damaged" reports the offset to prevent silent data loss.
    """
    files = folder.spark.read.load(
        folder.path, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    archive = struct(col("path").alias("uri"), col("length").alias("size")).alias(
        "archive"
    )
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "offset"
    )
    splits, n_splits = materialize_counting(
        files.filter("length > 0").select(archive, split_starts)
    )
    schema = "archive struct<uri: string, size: bigint>, offset bigint, successor bigint, exit bigint"
    scan_results = map_batches(
        splits.repartition(max(n_splits, 1)), partial(_scan_splits, split_bytes), schema
    )
    candidates = materialize(scan_results)
    entry_offsets = _find_split_entry_offsets(splits.filter("offset = 0"), candidates)
    discard_materialized(splits, candidates)
    return map_batches(
        entry_offsets.repartition(max(n_splits, 1)),
        partial(_read_splits, split_bytes),
        _RECORD_SCHEMA,
    )


def _find_split_entry_offsets(
    file_starts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Follow the record chain from the start of each file and return the offsets at which it enters a split."""
    node = struct("archive", "offset").alias("node")
    target = struct("archive", col("exit").alias("offset")).alias("target")
    pointers = candidates.filter("exit < archive.size").select(node, target)
    # Only file starts and pointer targets can be entry offsets, which leaves about one pointer per split.
    entry_candidates = file_starts.select(node).union(
        pointers.select("target").distinct()
    )
    pointers = materialize(pointers.join(entry_candidates, "node", "left_semi"))
    entry_offsets = traverse_chains(
        file_starts.select(lit(0).alias("source"), node), pointers
    ).select("node.*")
    discard_materialized(pointers)
    return entry_offsets


def _write_archive(
    folder_uri: str,
    run: uuid.UUID,
    date: str,
    compress: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"{TaskContext.get().partitionId():07d}.warc{'.gz' * compress}"
    with new_file(f"{folder_uri}/{file_name}") as file:
        for n_written, page in enumerate(chain([first_page], pages), 1):
            file.write(
                records.format_record(
                    *_build_page_record(page, run, f"{file_name} {n_written}", date),
                    compress,
                )
            )
    yield pa.record_batch({"n": [n_written]})


def _build_page_record(
    page: dict, run: uuid.UUID, location: str, date: str
) -> tuple[dict, bytes]:
    """Build a page's fields and block. A revisited response's id is digest-based, so any task can reference it."""
    has_duplicates = page["response_id"] is not None
    is_revisit = has_duplicates and page["page_id"] != page["response_id"]
    record_id = uuid.uuid5(
        run, page["digest"] if has_duplicates and not is_revisit else location
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": records.escape_target_uri(page["url"]),
        "WARC-Payload-Digest": records.labelled_digest(page["digest"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = records.REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{uuid.uuid5(run, page['digest']).urn}>"
        fields["Refers-To-Page-ID"] = page["response_id"]
    http_header = _HTTP_HEADER % len(page["payload"])
    return fields, http_header if is_revisit else http_header + page["payload"]


def _open_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, records.Archive, int, int]]:
    """Yield the archive metadata, open archive, offset and split end for each ``(archive, offset)`` row."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        stop = min(
            (row["offset"] // split_bytes + 1) * split_bytes, row["archive"]["size"]
        )
        with open_file(row["archive"]["uri"]) as file:
            yield row["archive"], records.Archive(file), row["offset"], stop


def _scan_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its successor and ``exit``: where its chain leaves the split, or null if it breaks."""
    for archive_info, archive, start, stop in _open_splits(split_bytes, batches):
        offsets, successors = (
            np.array(list(archive.candidates(start, stop)), np.int64)
            .reshape(-1, 2)
            .T.copy()
        )
        next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
        tail_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        while not np.array_equal(tail_idx, new_tail_idx := tail_idx[tail_idx]):
            tail_idx = new_tail_idx
        exits = pa.array(successors[tail_idx], mask=successors[tail_idx] < stop)
        archives = pa.repeat(pa.scalar(archive_info, _ARCHIVE_TYPE), len(offsets))
        yield pa.record_batch(
            {
                "archive": archives,
                "offset": offsets,
                "successor": successors,
                "exit": exits,
            }
        )


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records from each validated entry offset to the end of its split."""
    for archive_info, archive, offset, stop in _open_splits(split_bytes, batches):
        while offset < stop:
            rows = []
            batch_stop = min(stop, offset + _BYTES_PER_BATCH)
            while offset < batch_stop:
                fields, block, next_offset = archive.record(offset) or (
                    {"warc-type": DAMAGED},
                    None,
                    stop,
                )
                rows.append(
                    (archive_info["uri"], offset, *_record_to_row(fields, block))
                )
                offset = next_offset
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema(_RECORD_SCHEMA))


def _record_to_row(fields: dict[str, str], payload: bytes | None) -> tuple:
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if payload is None or fields.get("warc-type") == "revisit":
        payload = None
        n_bytes = records.parse_integer(
            records.parse_fields(http_header).get("content-length")
        )
    else:
        n_bytes = len(payload)
    return (
        *map(
            fields.get, ("warc-type", "warc-record-id", "warc-date", "warc-target-uri")
        ),
        records.parse_integer(fields.get("page-id")),
        fields.get("warc-refers-to"),
        records.parse_integer(fields.get("refers-to-page-id")),
        records.hex_digest(fields.get("warc-payload-digest")),
        n_bytes,
        payload,
    )
