"""Small test corpora. All words, texts and languages are synthetic."""

import random
import struct
from functools import cache

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rostrum.llm.jobs import SCHEMAS
from rostrum.llm.tokens import read_tokenizer

SYLLABLES = {
    "ta": "ta ri mo ken sul ba di nor el us".split(),
    "zo": "zö üch wer pf schl au ei ng tz ä".split(),
    "жи": "жи ло ра ми ков ст ен ый да ну".split(),
}

# Covers null and empty text, whitespace, combining marks, non-BMP and control characters, and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "e\u0301 É J\u030c ǰ İstanbul ΟΔΟΣ. Straße",
    "no\u00a0break\u2003em\x85next\x1cfile\u200bzero",
    "日本語のテキスト 😀👍🏽 𝔘𝔫𝔦",
    "nul\x00byte \x7f",
    "it's I'LL we've 'tis ''s a.'s x,'d 3.14, 1,000 ...!?. end.",
    "a<|endoftext|>b <|startoftext|><|endoftext|>. <|ENDOFTEXT|> <|endoftext",
    ". leading, ,marks .\u0301 a.\u0301",
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row node key size digest shard count n evidence host path score ids spans tie slot rank".split()


def words(n, seed, language="ta"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n)
    ]


def generate_prose(n_words, seed, language="ta"):
    """Generate ``n_words`` words of text, in sentences of up to nine words."""
    tokens = words(n_words, seed, language)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def documents(spark, texts, n_partitions=3):
    """Create a DataFrame of ``(doc_id, text)`` rows. Texts without an ID use their zero-based index."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        n_partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_tables(spark, data_dir, **tables):
    """Write each input table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@cache
def library_tokenizer(path=None):
    return Tokenizer.from_str(read_tokenizer(path))


def reference_token_ids(text, path=None):
    return library_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)
