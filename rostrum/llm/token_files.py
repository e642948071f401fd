"""Read and write a tokenized corpus as flat files that a trainer can memory-map.

A folder holds shards in ascending order of ``doc_id``, each made of three headerless little-endian files:

* ``<shard>.tokens``: the concatenated token ids of its documents, as uint16 if all ids fit and uint32 otherwise;
* ``<shard>.offsets``: each document's start offset in that file, then the end offset of the last one, as uint64;
* ``<shard>.doc_ids``: each document's id, as int64.

The Parquet table ``manifest`` has one row per shard. Its ``base`` is the number of tokens in all preceding shards, a
prefix sum over the shard totals, so tasks can write independently and the files still read as one stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from rostrum.llm.arrays import binary_column, run_start_mask
from rostrum.llm.files import new_file, open_file, read_array_slice
from rostrum.llm.tasks import map_batches, iter_slices
from rostrum.llm.tokens import (
    ID_TYPE,
    TEXT_SLICE_BYTES,
    flatten_ids,
    library_encoder,
    read_tokenizer,
)
from rostrum.sources.filesystem import Folder

_SHARD_SCHEMA = "shard bigint, dtype string, n_documents bigint, n_without_id bigint, n_tokens bigint"

IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, folder: Folder, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, write the ids to a new ``folder`` and return its manifest.

    Texts are range-partitioned by ``doc_id`` in a single shuffle and encoded by the task that writes them. The folder
    is committed atomically. A null or empty text is stored as just the end id. Documents with a null id sort first.
    Documents with duplicate ids are all kept, ordered by text hash. Other columns are ignored, and empty input
    produces a folder with no shards.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    if not 0 <= end_id < 2**32:
        raise ValueError(f"end_id must be an unsigned 32-bit integer, not {end_id}")
    definition = read_tokenizer(tokenizer_path)
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else "<u4"
    )
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("tie")
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    # This unpartitioned window runs in a single task, but its input is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with folder.parent.staging() as staging:
        staging.create()
        shards = map_batches(
            sorted_docs,
            partial(_write_shard, staging.uri, definition, end_id, dtype),
            _SHARD_SCHEMA,
        )
        manifest = shards.withColumn(
            "base", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
        )
        manifest.write.parquet((staging / "manifest").path)
        staging.move_to(folder)
    return read_manifest(folder)


def read_manifest(folder: Folder) -> DataFrame:
    """Return one row per shard with its number, dtype, counts and ``base`` offset."""
    return folder.spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        (folder / "manifest").path
    )


def read_token_files(folder: Folder) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset and token ``ids``, including the end id."""
    manifest = read_manifest(folder)
    shards = manifest.repartition(max(1, manifest.count()))
    return map_batches(
        shards,
        partial(_read_shards, folder.uri),
        "doc_id bigint, start bigint, ids binary",
    )


def shard_file_uri(folder_uri: str, shard: int, extension: str) -> str:
    """Return the URI of a shard's ``tokens``, ``offsets`` or ``doc_ids`` file."""
    return f"{folder_uri}/{shard:07d}.{extension}"


def _write_shard(
    folder_uri: str,
    definition: str,
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], TEXT_SLICE_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encode = library_encoder(definition)
    summary = {
        "shard": shard,
        "dtype": dtype,
        "n_documents": 0,
        "n_without_id": 0,
        "n_tokens": 0,
    }
    with (
        new_file(shard_file_uri(folder_uri, shard, "tokens")) as token_file,
        new_file(shard_file_uri(folder_uri, shard, "offsets")) as offset_file,
        new_file(shard_file_uri(folder_uri, shard, "doc_ids")) as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            ids, offsets = flatten_ids(encode(chunk["text"]))
            token_file.write(np.insert(ids, offsets[1:], end_id).astype(dtype))
            offset_file.write(
                (summary["n_tokens"] + offsets + np.arange(len(offsets)))[1:].astype(
                    "<u8"
                )
            )
            doc_id_file.write(chunk["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            summary["n_documents"] += len(chunk)
            summary["n_without_id"] += chunk["doc_id"].null_count
            summary["n_tokens"] += len(ids) + len(chunk)
    yield pa.RecordBatch.from_pylist([summary])


def _read_shards(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with (
            open_file(
                shard_file_uri(folder_uri, entry["shard"], "tokens")
            ) as token_file,
            open_file(
                shard_file_uri(folder_uri, entry["shard"], "offsets")
            ) as offset_file,
            open_file(
                shard_file_uri(folder_uri, entry["shard"], "doc_ids")
            ) as doc_id_file,
        ):
            offsets = read_array_slice(
                offset_file, "<u8", 0, entry["n_documents"] + 1
            ).astype(np.int64)
            batch_starts = np.flatnonzero(
                run_start_mask(offsets[:-1] // IDS_PER_BATCH)
            ).tolist()
            for start, stop in pairwise([*batch_starts, entry["n_documents"]]):
                ids = read_array_slice(
                    token_file, entry["dtype"], offsets[start], offsets[stop]
                )
                doc_ids = read_array_slice(doc_id_file, "<i8", start, stop).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_ids, mask=np.arange(start, stop) < entry["n_without_id"]
                        ),
                        "start": entry["base"] + offsets[start:stop],
                        "ids": binary_column(
                            ids.astype(ID_TYPE),
                            offsets[start : stop + 1] - offsets[start],
                        ),
                    }
                )
