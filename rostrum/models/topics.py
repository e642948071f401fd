"""Topic model for statements, using spherical k-means on TF-IDF vectors.

Plain k-means tends to put two topics in one cluster and spend another cluster on a few outliers. To avoid this, it
is run with more clusters than topics, and the most similar clusters are then merged.

Clustering uses feature hashing to bound the size of the broadcast centroids. Topic centroids are then recomputed
per word and stored as a table, which leaves the vocabulary size unbounded and resolves hash collisions.

Steps that group words by statement are partitioned by data volume, regardless of the session's shuffle partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    floor,
    get,
    inline,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from rostrum.operators.bags import build_word_bags
from rostrum.operators.skew import (
    fits_broadcast,
    lookup_join,
    compute_num_tasks,
    top_per_key,
)
from rostrum.schema import STATEMENT_KEY
from rostrum.sources.filesystem import Folder, write_table
from rostrum.sources.workspace import (
    discard_materialized,
    materialize,
    materialize_observing,
)

CLUSTERS_PER_TOPIC = 4

HASHED_FEATURES = 2**15

COUNTS_PER_TASK = 2**19

_MODEL_SCHEMA = "word string, idf double, centres array<double>"


def word_counts(rows: DataFrame) -> DataFrame:
    """Return one row per statement and ``word``, with its ``count``."""
    return build_word_bags(rows).select(
        "statement.*", inline(arrays_zip("words", "counts")).alias("word", "count")
    )


def _sublinear_tf() -> Column:
    return (floor(log2("count")) + 1).cast("int")


def _with_vocabulary(
    counts: DataFrame, vocabulary: DataFrame, n_partitions: int
) -> DataFrame:
    """Left join ``vocabulary`` on word and repartition by statement. Hash joins avoid sorting ``counts``."""
    if fits_broadcast(
        vocabulary.select(*(col(name).cast("string") for name in vocabulary.columns))
    ):
        return counts.repartition(n_partitions, *STATEMENT_KEY).join(
            broadcast(vocabulary), "word", "left"
        )
    return lookup_join(counts, vocabulary.hint("shuffle_hash"), ["word"]).repartition(
        n_partitions, *STATEMENT_KEY
    )


def _cluster_statements(
    counts: DataFrame, n_clusters: int, seed: int, n_partitions: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster hashed TF-IDF vectors; return each statement's ``cluster`` and the centroids scaled by cluster size."""
    # Aggregate by hash bucket first to bound the bag-of-words size, even for very long statements.
    bucket = pmod(xxhash64("word"), lit(HASHED_FEATURES)).cast("string").alias("bucket")
    bags = (
        counts.repartition(n_partitions, *STATEMENT_KEY)
        .groupBy(*STATEMENT_KEY, bucket)
        .agg(F.sum("count").alias("count"))
        .groupBy(*STATEMENT_KEY)
        .agg(
            flatten(collect_list(array_repeat("bucket", _sublinear_tf()))).alias(
                "buckets"
            )
        )
    )
    bags = materialize(bags)
    vectorizer_model = CountVectorizer(
        inputCol="buckets", outputCol="counts", vocabSize=HASHED_FEATURES
    ).fit(bags)
    tf_vectors = vectorizer_model.transform(bags)
    idf_model = IDF(inputCol="counts").fit(tf_vectors)
    idf = np.log((idf_model.numDocs + 1) / np.array(idf_model.docFreq))
    # Centroid initialization uses Euclidean distance, so normalize the vectors even though the fit uses cosine.
    stages = [
        ElementwiseProduct(
            scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="weights"
        ),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    vectors = PipelineModel(stages).transform(tf_vectors)
    model = KMeans(
        k=n_clusters, distanceMeasure="cosine", predictionCol="cluster", seed=seed
    ).fit(vectors)
    cluster_sums = [
        centroid * size
        for centroid, size in zip(model.clusterCenters(), model.summary.clusterSizes)
    ]
    assignments = materialize(
        model.transform(vectors).select(*STATEMENT_KEY, "cluster")
    )
    discard_materialized(bags)
    return assignments, np.array(cluster_sums)


def _merge_clusters_into_topics(cluster_sums: np.ndarray, n_topics: int) -> list[int]:
    """Greedily merge clusters and return the topic index of each.

    ``cluster_sums`` holds centroids scaled by cluster size. Each step merges the pair minimizing ``|a| + |b| - |a + b|``.
    """
    cluster_to_topic = np.arange(len(cluster_sums))
    while len(cluster_sums) > min(n_topics, cluster_sums.any(axis=1).sum()):
        dot_products = cluster_sums @ cluster_sums.T
        squared_norms = dot_products.diagonal()
        norms = np.sqrt(squared_norms)
        merge_cost = np.add.outer(norms, norms) - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * dot_products
        )
        np.fill_diagonal(merge_cost, np.inf)
        target, source = sorted(np.unravel_index(merge_cost.argmin(), merge_cost.shape))
        cluster_sums[target] += cluster_sums[source]
        cluster_sums = np.delete(cluster_sums, source, axis=0)
        cluster_to_topic = np.where(
            cluster_to_topic == source,
            target,
            cluster_to_topic - (cluster_to_topic > source),
        )
    return cluster_to_topic.tolist()


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model: one row per ``word``, with its ``idf`` and its weight in each topic centroid."""

    vocabulary: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, n_topics: int = 12, seed: int = 0) -> TopicModel:
        """Fit the model on all statements and words in the output of :func:`word_counts`."""
        n_statements, n_rows = (
            counts.groupBy(*STATEMENT_KEY)
            .count()
            .agg(count("*"), F.sum("count"))
            .first()
        )
        if not n_statements:
            return cls(counts.sparkSession.createDataFrame([], _MODEL_SCHEMA))
        n_partitions = compute_num_tasks(counts.sparkSession, n_rows, COUNTS_PER_TASK)
        assignments, cluster_sums = _cluster_statements(
            counts, CLUSTERS_PER_TOPIC * n_topics, seed, n_partitions
        )
        cluster_to_topic = _merge_clusters_into_topics(cluster_sums, n_topics)
        topics = range(max(cluster_to_topic) + 1)

        idf = materialize(
            counts.groupBy("word").agg(
                log((n_statements + 1) / count("*")).alias("idf")
            )
        )
        tfidf = _with_vocabulary(counts, idf, n_partitions).withColumn(
            "weight", _sublinear_tf() * col("idf")
        )
        statement_norms = tfidf.groupBy(*STATEMENT_KEY).agg(
            sqrt(F.sum(col("weight") ** 2)).alias("length")
        )
        statements = statement_norms.join(assignments, list(STATEMENT_KEY)).withColumn(
            "topic", lit(cluster_to_topic)[col("cluster")]
        )
        tfidf_with_topics = tfidf.join(
            statements.hint("shuffle_hash"), list(STATEMENT_KEY), "left"
        )
        normalized_weight = col("weight") / col("length")
        totals = array(
            *(
                F.sum(when(col("topic") == topic, normalized_weight).otherwise(0.0))
                for topic in topics
            )
        )
        word_totals, topic_norms = materialize_observing(
            tfidf_with_topics.groupBy("word", "idf").agg(totals.alias("totals")),
            **{str(topic): sqrt(F.sum(col("totals")[topic] ** 2)) for topic in topics},
        )
        discard_materialized(assignments, idf)
        centroids = array(
            *(col("totals")[topic] / topic_norms[str(topic)] for topic in topics)
        )
        return cls(word_totals.select("word", "idf", centroids.alias("centres")))

    def save(self, folder: Folder) -> None:
        """Write the model as one table."""
        write_table(self.vocabulary, folder)

    @classmethod
    def load(cls, folder: Folder) -> TopicModel:
        """Load a model written by :meth:`save`."""
        return cls(folder.spark.read.schema(_MODEL_SCHEMA).parquet(folder.path))

    def leading_words(self, n: int = 10) -> DataFrame:
        """Return the top ``n`` words of each topic by weight."""
        weights = self.vocabulary.select(
            "word", posexplode("centres").alias("topic", "weight")
        )
        top_words = top_per_key(
            weights.filter(col("weight") > 0),
            ["topic"],
            [desc("weight"), "word"],
            n,
            "place",
        )
        return top_words.select("topic", "place", "word", "weight")

    def assign(self, counts: DataFrame) -> DataFrame:
        """Return each statement's ``n_words`` and nearest ``topic``, given the :func:`word_counts` of any release."""
        n_topics = self.vocabulary.agg(F.max(array_size("centres"))).first()[0] or 1
        similarities = (
            F.sum(_sublinear_tf() * col("idf") * get("centres", topic))
            for topic in range(n_topics)
        )
        n_partitions = compute_num_tasks(
            counts.sparkSession, counts.count(), COUNTS_PER_TASK
        )
        statements = (
            _with_vocabulary(counts, self.vocabulary, n_partitions)
            .groupBy(*STATEMENT_KEY)
            .agg(
                F.sum("count").alias("n_words"),
                array(*similarities).alias("similarities"),
            )
        )
        nearest_topic = coalesce(
            array_position("similarities", array_max("similarities")) - 1, lit(0)
        )
        return statements.select(
            *STATEMENT_KEY, "n_words", nearest_topic.cast("int").alias("topic")
        )
