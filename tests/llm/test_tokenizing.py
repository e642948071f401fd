"""Test encoding, decoding and token files against whole-text output from the tokenizers library."""

import hashlib
import json
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm import bpe, jobs, token_files, tokens
from tests import support
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library_tokenizer,
    pack_token_ids,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows

FRAGMENTS = [*"aAbé.,' \n1!", "\u0301", "'s", "the", "<|endoftext|>"]
TEXTS = st.one_of(
    st.text(max_size=30), st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
)


def load_encoders():
    definition = tokens.read_tokenizer()
    return tokens.library_encoder(definition), bpe.load_codec(definition).encode


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_word_by_word_encoding_equals_whole_text_encoding(texts):
    for encode in load_encoders():
        assert encode(pa.array(texts)).to_pylist() == [
            pack_token_ids(reference_token_ids(text)) for text in texts
        ]


def test_equal_rank_pairs_in_long_words_merge_left_to_right():
    texts = [
        "a" * 3001,
        "ab" * 2000,
        "!" * 777,
        "".join(random.Random(0).choices("etaoin", k=9000)),
    ]
    assert load_encoders()[1](pa.array(texts)).to_pylist() == [
        pack_token_ids(reference_token_ids(text)) for text in texts
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters():
    # The input is deliberately invalid UTF-8.
    corrupted = pa.array([b"caf\xe9 open"]).view(pa.string())
    for encode in load_encoders():
        assert encode(corrupted).to_pylist() == [
            pack_token_ids(reference_token_ids("caf\ufffd open"))
        ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 2000)
    for seed in range(5):
        text = generate_prose(400, seed)
        assert load_encoders()[0](pa.array([text])).to_pylist() == [
            pack_token_ids(reference_token_ids(text))
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_library_on_edge_cases(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "a"),
        (99, generate_prose(60_000, 1)),
    ]
    result = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, rows, 1)), path), path
    )
    result = result.select(
        "doc_id",
        tokens.id_array("ids"),
        "decoded",
        tokens.token_ids("text", path),
        "row",
    )
    ids = [reference_token_ids(text, path) for _, text in rows]
    decoded = library_tokenizer(path).decode_batch(ids, skip_special_tokens=False)
    assert_rows(
        result,
        [
            (row[0], token_ids, text, pack_token_ids(token_ids), "mine")
            for row, token_ids, text in zip(rows, ids, decoded)
        ],
    )


def test_decode_skips_unknown_ids_and_handles_empty_input(spark):
    ids_df = spark.createDataFrame(
        [(pack_token_ids([320, 60_000, 49407]),), (None,)], "ids binary"
    )
    assert_rows(bpe.decode(ids_df).select("decoded"), [("a</w> <|endoftext|>",), ("",)])
    assert bpe.decode(bpe.encode(documents(spark, []))).count() == 0


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    config = json.loads(tokens.read_tokenizer())
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents(spark, ["a"]), str(tmp_path / "other.json"))


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_form_contiguous_stream_sorted_by_doc_id(
    spark, folder, end_id, dtype
):
    rows = [
        (7 * i - 40, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(500_000, 0), "last"])
    ]
    shuffled_df = with_conflicting_columns(
        documents(spark, random.Random(0).sample(rows, len(rows)))
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = token_files.write_token_files(shuffled_df, folder, end_id).collect()
    ids = [[*reference_token_ids(text), end_id] for _, text in rows]
    starts = [0, *accumulate(map(len, ids))]

    assert len(manifest) > 1 and {shard.dtype for shard in manifest} == {dtype}
    stream = np.concatenate(
        [
            np.memmap(path, dtype, "r")
            for path in sorted(Path(folder.path).glob("*.tokens"))
        ]
    )
    assert stream.tolist() == [token for token_ids in ids for token in token_ids]
    offsets = {
        shard.base + offset
        for shard in manifest
        for offset in np.fromfile(
            token_files.shard_file_uri(folder.path, shard.shard, "offsets"), "<u8"
        ).tolist()
    }
    assert sorted(offsets) == starts
    expected = [
        (row[0], start, pack_token_ids(token_ids))
        for row, start, token_ids in zip(rows, starts, ids)
    ]
    assert_rows(token_files.read_token_files(folder), expected)


def test_token_files_keep_null_and_duplicate_ids_and_are_never_overwritten(
    spark, folder
):
    docs = documents(spark, [(5, "a"), (None, "b"), (5, "a"), (0, None)])
    token_files.write_token_files(docs, folder, 2)
    packed_a = pack_token_ids([*reference_token_ids("a"), 2])
    packed_b = pack_token_ids([*reference_token_ids("b"), 2])
    assert_rows(
        token_files.read_token_files(folder),
        [
            (None, 0, packed_b),
            (0, 2, pack_token_ids([2])),
            (5, 3, packed_a),
            (5, 5, packed_a),
        ],
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, folder, 2)


def test_empty_input_writes_no_shards(spark, folder):
    assert token_files.write_token_files(documents(spark, []), folder, 2).count() == 0
    assert token_files.read_token_files(folder).count() == 0


def test_tokenization_jobs_match_reference_on_sample_data(spark, sample_dir):
    docs = sorted(jobs.read_table(spark, sample_dir, "documents").collect())
    ids = [reference_token_ids(doc.text) for doc in docs]
    decoded = library_tokenizer().decode_batch(ids, skip_special_tokens=False)
    assert_rows(
        jobs.encode_and_decode(spark, sample_dir),
        [
            (
                doc.doc_id,
                len(token_ids),
                hashlib.sha256(pack_token_ids(token_ids)).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for doc, token_ids, text in zip(docs, ids, decoded)
        ],
    )
    ids_with_eos = [[*token_ids, 2] for token_ids in ids]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    assert_rows(
        jobs.export_token_files(spark, sample_dir),
        [
            (doc.doc_id, start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
            for doc, token_ids, start in zip(docs, ids_with_eos, starts)
        ],
    )
