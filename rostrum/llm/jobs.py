"""Predefined jobs. Each applies one operator to a full table in a data directory, called as ``job(spark, data_dir)``.

When an operator's output is large, such as token ids or deduplicated text, the job returns its size and a digest per
document instead, so that results can be compared across runs, machines and tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
)

from rostrum.llm import bpe, packing, token_files, tokens, top_k, warc
from rostrum.llm.fingerprints import with_fingerprints
from rostrum.llm.jaccard import JaccardJoin
from rostrum.llm.language import LanguageModel
from rostrum.llm.quality import QualityModel
from rostrum.llm.spans import bytes_outside
from rostrum.llm.suffix_index import DEFAULT_MIN_LENGTH, with_repeated_spans
from rostrum.sources.tables import is_small_table, get_table_folder
from rostrum.sources.workspace import materialize, get_output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema. ``spread`` repartitions a table too small to split across all cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(
        get_table_folder(spark, data_dir, name).path
    )
    if spread and is_small_table(spark, data_dir, name):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a low-quality and toxicity model, with ``source`` as the host and ``lang`` as the path (as in ``/en/``)."""
    defects = {"low_quality": col("quality") == 0, "toxic": col("toxic") == 1}
    return QualityModel.fit(docs, labels, defects, host=col("source"), path=col("lang"))


def pack_texts(
    docs: DataFrame,
    capacity: int = packing.DEFAULT_CAPACITY,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and return each chunk's packed position and the CRC-32 of its ids."""
    encoded = docs.select(
        "doc_id",
        tokens.append_id(tokens.token_ids("text", tokenizer_path), end_id).alias("ids"),
    )
    chunks = packing.split_into_chunks(encoded, capacity)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for low quality and toxicity from its text and site, and flag whether to keep it."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return model.classify(docs).drop("text", "lang", "source", "n_chars")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` other vectors by quantized inner product for each id divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding").alias("vector")
    )
    return top_k.top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document for detecting exact duplicates and measuring overlap between texts."""
    return with_fingerprints(
        read_table(spark, data_dir, "documents", spread=True)
    ).select("doc_id", "fingerprint")


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.DEFAULT_CAPACITY,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, splitting only those that exceed ``capacity``."""
    return pack_texts(
        read_table(spark, data_dir, "documents", spread=True),
        capacity,
        tokenizer_path=tokenizer_path,
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the minimum id in its connected component of the Jaccard similarity graph."""
    docs = read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
    join = JaccardJoin(docs, shingle_words, threshold)
    components = materialize(join.components())
    join.release()
    return components


def near_duplicate_link_counts(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Count each document's near-duplicates by Jaccard similarity. Verifies all pairs in a near-duplicate group."""
    docs = read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
    return JaccardJoin(docs, shingle_words, threshold).link_counts()


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip each text through BPE and return the token count and digests of the ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    encoded = bpe.encode(docs, tokenizer_path).select(
        "doc_id",
        "ids",
        tokens.count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
    )
    decoded = bpe.decode(encoded, tokenizer_path)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 2,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all token ids to flat files ordered by ``doc_id``, then read them back and summarize each document."""
    folder = get_output_folder(spark, output_dir, "export_token_files") / "tokens"
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), folder, end_id, tokenizer_path
    )
    return token_files.read_token_files(folder).select(
        "doc_id",
        "start",
        tokens.count_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def identify_languages(
    spark: SparkSession, data_dir: str, n_folds: int = 4, held_out_fold: int = 2
) -> DataFrame:
    """Predict each document's language, training on all folds except ``held_out_fold``. Null ids have no fold."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(fold != held_out_fold)
    )
    docs = read_table(spark, data_dir, "documents", spread=True)
    docs_with_holdout = docs.select(
        "doc_id", fold.eqNullSafe(held_out_fold).alias("held_out"), "text"
    )
    return model.identify(docs_with_holdout).drop("text")


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = DEFAULT_MIN_LENGTH
) -> DataFrame:
    """Remove duplicated substrings of at least ``min_length`` bytes and summarize each document's remaining text."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    with_spans = with_repeated_spans(
        docs.select("doc_id", coalesce("text", lit("")).alias("text")), min_length
    )
    n_removed = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    counts = {
        "n_bytes": octet_length("text"),
        "n_removed": n_removed,
        "n_spans": size("spans"),
    }
    return with_spans.select(
        "doc_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        sha2(bytes_outside("text", "spans"), 256).alias("kept_sha256"),
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compress: bool = False,
) -> DataFrame:
    """Write pages to WARC files, with duplicate payloads as revisit records, then read back and summarize each one."""
    folder = get_output_folder(spark, output_dir, "archive_pages") / "archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), folder, compress=compress)
    return warc.read_archives(folder).select(
        "page_id",
        "payload_bytes",
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        col("refers_to_page_id").alias("refers_to"),
    )


JOBS = (
    classify_quality,
    identify_languages,
    fingerprint_documents,
    near_duplicate_components,
    near_duplicate_link_counts,
    remove_repeated_passages,
    nearest_neighbours,
    encode_and_decode,
    pack_documents,
    export_token_files,
    archive_pages,
)
