"""Choose among the proposed spans by a calibrated classifier, and redact the chosen ones."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm.corpus import DOC_KEY, doc_key, sanitize_text
from cartload.llm.pii.boosting import BoostedTrees, sigmoid
from cartload.llm.pii.candidates import PII_KINDS, generate_candidates
from cartload.sources.scratch import materialize

MAX_TRAINING_SPANS = 50_000
MISS_COST = 2.0

_CALIBRATION_FOLDS = 3
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class SpanClassifier:
    """Trees that score a candidate, a line that makes the score a probability, and each kind's threshold for it."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_training_spans: int = MAX_TRAINING_SPANS,
        miss_cost: float = MISS_COST,
    ) -> SpanClassifier:
        """Learn from documents with all their true `spans`, an array of `kind`, `start` and `end`.

        The trees see at most `max_training_spans` candidates, drawn by hash from two thirds of the documents. All
        candidates of the other third calibrate them, and set the thresholds at which errors cost least, a missed span
        counting as `miss_cost` false alarms.
        """
        place = [DOC_KEY, "kind", "start", "end"]
        truth = (
            labelled.select(doc_key(), F.inline("spans"))
            .select(*place, F.lit(True).alias("label"))
            .distinct()
        )
        candidates = materialize(
            generate_candidates(labelled)
            .join(truth, place, "left")
            .fillna({"label": False})
        )
        for_calibration = F.pmod(F.xxhash64(DOC_KEY), _CALIBRATION_FOLDS) == 0

        drawn = (
            candidates.filter(~for_calibration)
            .orderBy(F.xxhash64(*place))
            .limit(max_training_spans)
        )
        sample = drawn.select("features", "label").collect()
        if len({row.label for row in sample}) < 2:
            raise ValueError(
                "the labelled documents must hold both true and false candidates"
            )
        trees = BoostedTrees.fit(*map(np.array, zip(*sample)))

        rounded = F.round(trees.margin(F.col("features")), 1)
        histogram = (
            candidates.filter(for_calibration)
            .groupBy("kind", rounded, "label")
            .count()
            .collect()
        )
        if not histogram:
            raise ValueError(
                "too few labelled documents to set some aside for calibration"
            )
        kinds, margins, labels, counts = map(np.array, zip(*sorted(histogram)))
        slope, intercept = _fit_platt_scaling(margins, labels, counts)
        chances = sigmoid(slope * margins + intercept)
        costs = counts * np.where(labels, miss_cost, -1)
        thresholds = {
            kind: _find_min_cost_threshold(chances, costs * (kinds == kind), miss_cost)
            for kind in PII_KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def probability(self, features: Column) -> Column:
        """How likely a candidate is to be personal data."""
        return 1 / (
            1 + F.exp(-(self.slope * self.trees.margin(features) + self.intercept))
        )

    def threshold(self, kind: Column) -> Column:
        """The probability from which a candidate of this kind is redacted."""
        return F.coalesce(
            *(F.when(kind == name, limit) for name, limit in self.thresholds.items())
        )


def detect_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """For every row, repeats too: `doc_id`, its `spans` in order of start, and the `redacted` text.

    A span has `kind`, `start` and `end` in code points, `is_base` and `probability`. Base spans always stay, even where
    they overlap. Another stays if it reaches its threshold and lies inside no other; of two in the same place the
    likelier wins. A null or empty text has no spans. Texts are shuffled only if `redacted` is selected.
    """
    # As a generator the classifier runs once; as a plain column, the filter would get a copy of its own.
    scored = generate_candidates(docs).withColumn(
        "probability", F.explode(F.array(classifier.probability(F.col("features"))))
    )
    accepted = scored.filter(
        F.col("is_base") | (F.col("probability") >= classifier.threshold(F.col("kind")))
    )
    by_start = Window.partitionBy(DOC_KEY).orderBy(
        "start", F.desc("end"), F.desc("is_base"), F.desc("probability"), "kind"
    )
    covered = F.max("byte_end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        accepted.withColumn("covered", F.coalesce(covered, F.lit(0)))
        .filter("is_base OR byte_end > covered")
        .groupBy(DOC_KEY)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("start", "end", "kind", "is_base", "probability")
                )
            ).alias("spans"),
            F.expr(
                "sort_array(collect_list(IF(byte_end > covered, struct(covered, byte_start, kind), NULL))) AS cuts"
            ),
            F.max("byte_end").alias("last_end"),
        )
    )
    contents = docs.select(doc_key(), sanitize_text().cast("binary").alias("content"))
    # Cutting bytes takes constant time, whereas finding a code point means reading the text from its start.
    redacted = """concat_ws('',
        transform(cuts, cut -> concat(
            string(substring(content, cut.covered + 1, greatest(cut.byte_start - cut.covered, 0))),
            '<', cut.kind, '>')),
        string(substring(content, coalesce(last_end, 0) + 1)))"""
    return contents.join(spans, DOC_KEY, "left").selectExpr(
        f"{DOC_KEY}.doc_id",
        "coalesce(spans, array()) AS spans",
        f"{redacted} AS redacted",
    )


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Logistic regression of the labels on the margins. A small penalty keeps it finite where they separate fully."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        chances = sigmoid(inputs @ line)
        curvature = (inputs.T * (counts * chances * (1 - chances))) @ inputs + np.eye(2)
        line += np.linalg.solve(
            curvature, inputs.T @ (counts * (labels - chances)) - line
        )
    return float(line[0]), float(line[1])


def _find_min_cost_threshold(
    chances: np.ndarray, costs_of_rejecting: np.ndarray, miss_cost: float
) -> float:
    """Of the thresholds with the least cost, the one nearest to what perfect calibration would call for."""
    options = sorted(
        np.arange(1, 100) / 100, key=lambda option: abs(option - 1 / (1 + miss_cost))
    )
    return float(
        min(options, key=lambda option: costs_of_rejecting[chances < option].sum())
    )
