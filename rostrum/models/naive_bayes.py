"""Naive Bayes text classification, implemented with joins and aggregations.

One model holds a separate classifier per group, such as a language or a country. It is stored as two tables,
so neither the vocabulary nor the number of groups is limited by the memory of one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    log,
    log1p,
    min_by,
    struct,
    when,
)

from rostrum.functions.text import terms
from rostrum.operators.skew import lookup_join
from rostrum.schema import STATEMENT_KEY
from rostrum.sources.filesystem import Folder
from rostrum.sources.workspace import materialize, write_tables

CLASS_KEY = ("group", "label")


def _explode_terms(statements: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Return each statement's ``columns`` once per ``term``, deduplicating terms per fragment to dampen repetition."""
    fragments = lookup_join(
        rows.select(*STATEMENT_KEY, "text"), statements, STATEMENT_KEY, "inner"
    )
    return fragments.select(
        *columns, explode(array_distinct(terms("text"))).alias("term")
    )


def _select_informative_terms(
    counts: DataFrame, statements: DataFrame, min_count: int
) -> DataFrame:
    """Select the ``term`` and ``group`` pairs for which per-label rates fit better than a single pooled rate.

    Uses the Bayesian information criterion (BIC). Most terms are dropped, as they would only add noise to predictions.
    """
    count, total = col("count"), col("total")
    class_sizes = counts.groupBy(*CLASS_KEY).agg(F.sum(count).alias("class_size"))
    group_sizes = counts.groupBy("group").agg(F.sum(count).alias("group_size"))
    bic_penalty = (count_distinct("label") - 1) * log(F.count("*")) / 2
    group_stats = lookup_join(
        statements.groupBy("group").agg(bic_penalty.alias("penalty")),
        group_sizes,
        ["group"],
    )
    log_likelihoods = (
        lookup_join(counts, class_sizes, CLASS_KEY)
        .groupBy("term", "group")
        .agg(
            F.sum(count * log(count / col("class_size"))).alias("apart"),
            F.sum(count).alias("total"),
        )
    )
    gain = col("apart") - total * log(total / col("group_size"))
    informative_terms = lookup_join(log_likelihoods, group_stats, ["group"]).filter(
        (total >= min_count) & (gain > col("penalty"))
    )
    return informative_terms.select("term", "group")


def weighted_mode(label: str, weight: Column) -> Column:
    """Return the label with the highest weight, breaking ties by ascending label."""
    return min_by(label, struct(-weight, label))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted Naive Bayes model.

    ``classes`` has one row per ``group`` and ``label``, with the training count ``n_statements`` and ``log_unseen``,
    the smoothed log probability of a vocabulary term not seen in that class. ``weights`` has one row per observed
    ``group``, ``term`` and ``label``, with the log ``lift`` over that baseline.
    """

    classes: DataFrame
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        statements: DataFrame,
        rows: DataFrame,
        smoothing: float = 0.5,
        min_count: int = 3,
    ) -> NaiveBayes:
        """Fit the model on ``statements``, which have a ``group`` and a ``label``, and their texts in ``rows``."""
        counts = materialize(
            _explode_terms(statements, rows, *CLASS_KEY)
            .groupBy("term", *CLASS_KEY)
            .count()
        )
        vocabulary = _select_informative_terms(counts, statements, min_count)
        vocab_counts = materialize(
            lookup_join(counts, vocabulary, ["term", "group"], "left_semi")
        )

        classes = statements.groupBy(*CLASS_KEY).agg(F.count("*").alias("n_statements"))
        classes = lookup_join(
            classes,
            vocab_counts.groupBy(*CLASS_KEY).agg(F.sum("count").alias("n_uses")),
            CLASS_KEY,
        )
        classes = lookup_join(
            classes,
            vocab_counts.groupBy("group").agg(count_distinct("term").alias("n_terms")),
            ["group"],
        )
        log_unseen = -log(
            coalesce("n_uses", lit(0)) / smoothing + coalesce("n_terms", lit(1))
        )
        return cls(
            classes.select(
                "group", "label", "n_statements", log_unseen.alias("log_unseen")
            ),
            vocab_counts.select(
                "group", "term", "label", log1p(col("count") / smoothing).alias("lift")
            ),
        )

    def save(self, folder: Folder) -> None:
        """Write the model's two tables under ``folder``."""
        write_tables(folder, classes=self.classes, weights=self.weights)

    @classmethod
    def load(cls, folder: Folder) -> NaiveBayes:
        """Load a model written by :meth:`save`."""
        return cls(
            *(
                folder.spark.read.parquet((folder / name).path)
                for name in ("classes", "weights")
            )
        )

    def predict(self, statements: DataFrame, rows: DataFrame) -> DataFrame:
        """Add the ``predicted`` label to ``statements``, which have a ``group`` and a unique ``statement_id``.

        The prediction is null for groups not seen during training.
        """
        # Null-label rows count each statement's in-vocabulary terms, as every class adds log_unseen once per term.
        counter_rows = (
            self.weights.select("group", "term").distinct().withColumn("lift", lit(1.0))
        )
        weights = self.weights.unionByName(counter_rows, allowMissingColumns=True)
        term_lifts = lookup_join(
            _explode_terms(statements, rows, "statement_id", "group"),
            weights,
            ["term", "group"],
            "inner",
        )
        candidates = lookup_join(
            statements.select("statement_id", "group"), self.classes, ["group"], "inner"
        )
        class_totals = (
            term_lifts.unionByName(candidates, allowMissingColumns=True)
            .groupBy("statement_id", "label")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("lift", "n_statements", "log_unseen")
                )
            )
            .fillna({"lift": 0.0})
        )
        # Window partitions stay small: after aggregation, a statement of any length has one row per class.
        term_count = when(col("label").isNull(), col("lift")).otherwise(0)
        n_known_terms = F.max(term_count).over(Window.partitionBy("statement_id"))
        score = log("n_statements") + n_known_terms * col("log_unseen") + col("lift")
        scored = class_totals.withColumn("score", score).filter(
            col("score").isNotNull()
        )
        predictions = scored.groupBy("statement_id").agg(
            weighted_mode("label", col("score")).alias("predicted")
        )
        return statements.join(predictions, "statement_id", "left")
