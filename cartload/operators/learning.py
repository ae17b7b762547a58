"""Model training shared by several jobs. Models are trained on all rows, and inference runs in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.frames import join_summary
from cartload.sources.scratch import materialize, materialize_with_metric

_L2_REG_PARAM = 1e-3
# Sum scores as decimals so that the result does not depend on summation order.
SCORE_DECIMAL_TYPE = "decimal(18,9)"


def build_kmeans(n_clusters: int, seed: int) -> KMeans:
    """Build a row-solver k-means estimator. The block solver fails with fewer distinct points than clusters."""
    return KMeans(
        k=n_clusters,
        seed=seed,
        solver="row",
        initSteps=3,
        maxIter=100,
        tol=0.005,
        predictionCol="cluster",
    )


def predict_probability(
    train_df: DataFrame, score_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add the `probability` of the boolean label to `score_df`.

    If no feature varies or only one class is present, every row gets the smoothed base rate.
    """
    examples = train_df.select(
        *features, F.col(label_col).cast("double").alias("label")
    )
    variance_checks = F.array(*(F.min(name) < F.max(name) for name in features))
    examples, (n_examples, n_positive, variance_flags) = materialize_with_metric(
        examples,
        F.struct(F.count("*"), F.count_if(F.col("label") == 1), variance_checks),
    )
    input_cols = [
        name for name, has_variance in zip(features, variance_flags) if has_variance
    ]
    if not input_cols or n_positive in (0, n_examples):
        return score_df.withColumn(
            "probability", F.lit((n_positive + 0.5) / (n_examples + 1))
        )
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_REG_PARAM, predictionCol="probability"
    )
    return (
        regression.fit(assembler.transform(examples))
        .transform(assembler.transform(score_df))
        .drop("features")
    )


def cross_predict_labels(
    documents: DataFrame, default_label: str | None, n_folds: int
) -> DataFrame:
    """Return an out-of-fold `predicted` label for documents with `id`, `terms` and a nullable `label`.

    Documents are hashed into folds by id, and each fold is scored by a model trained on the other folds, which
    prevents label leakage. If the training folds have no labels, the prediction is `default_label`. The model is
    complement naive Bayes, which is robust to class imbalance. Term counts stay in a DataFrame, so the
    vocabulary size is not capped.
    """
    fold = F.pmod(F.xxhash64("id"), F.lit(n_folds)).alias("fold")
    documents = materialize(
        documents.select("id", "label", F.array_distinct("terms").alias("terms"), fold)
    )
    occurrences = documents.select(
        "id", "label", "fold", F.explode("terms").alias("term")
    )
    other_folds = F.explode(
        F.array_remove(
            F.sequence(F.lit(0).cast("long"), F.lit(n_folds - 1)), F.col("fold")
        )
    )
    counts = occurrences.dropna(subset="label").groupBy("fold", "label", "term").count()
    # From here on, each fold's rows hold the training counts from all other folds.
    counts = (
        counts.withColumn("fold", other_folds)
        .groupBy("fold", "label", "term")
        .agg(F.sum("count").alias("n"))
    )
    term_total = F.sum("n").over(Window.partitionBy("fold", "term"))
    gain = F.log((term_total + 1) / (term_total - F.col("n") + 1)).cast(
        SCORE_DECIMAL_TYPE
    )
    weights = materialize(
        counts.withColumn("gain", gain).withColumnRenamed("label", "predicted")
    )

    totals = weights.groupBy("fold").agg(
        (F.sum("n") + F.count_distinct("term")).alias("smoothed_total")
    )
    classes = (
        weights.groupBy("fold", "predicted")
        .agg(F.sum("n").alias("n"))
        .join(totals, "fold")
    )
    classes = materialize(
        classes.selectExpr("fold", "predicted", "ln(smoothed_total - n) AS per_term")
    )
    matched = materialize(
        occurrences.join(weights, ["fold", "term"]).select(
            "id", "term", "predicted", "gain"
        )
    )
    known_term_counts = matched.groupBy("id").agg(
        F.count_distinct("term").alias("n_known")
    )
    gains = matched.groupBy("id", "predicted").agg(F.sum("gain").alias("gain"))
    candidates = join_summary(documents, known_term_counts, ["id"]).join(
        classes, "fold", "left"
    )
    scored = candidates.join(gains, ["id", "predicted"], "left")
    best = F.expr(
        "min_by(predicted, (-coalesce(n_known, 0) * per_term - coalesce(gain, 0), per_term, predicted))"
    )
    return scored.groupBy("id", "label").agg(
        F.coalesce(best, F.lit(default_label)).alias("predicted")
    )
