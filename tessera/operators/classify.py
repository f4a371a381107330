"""Deterministic splits and random-forest classification with Spark ML.

The train/held-out split hashes the entity key, so it does not depend on partitioning,
row order or the run (a seeded ``randomSplit`` does). Categories are numbered by falling
frequency with ties alphabetical (Spark's ``StringIndexer``). Rows with a missing label
or feature are skipped; the label may never be one of the features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import rank_all

HELD_OUT_PERCENT = 20


def hash_percentile(key: Column) -> Column:
    """0..99 from the first 8 hex digits of the MD5 of the key's decimal text."""
    head = F.substring(F.md5(key.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % 100).cast("int")


def in_train(key: Column, held_out_percent: int = HELD_OUT_PERCENT) -> Column:
    """True for training rows: hash percentile below 100 - held_out_percent."""
    return hash_percentile(key) < (100 - held_out_percent)


def category_index(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """(column, count, index_col): each non-NULL value numbered by falling frequency,
    ties by value ascending, as a classifier's category index."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_all(counts, [F.col("count").desc(), F.col(column)], index_col)
    return ranked.select(column, "count", (F.col(index_col) - 1).cast("double").alias(index_col))


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose given columns are all non-NULL and, if floating, not NaN."""
    cond = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if df.schema[c].dataType.typeName() in ("float", "double"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.where(cond)


def feature_arrays(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = (), handle_invalid: str = "skip"
) -> DataFrame:
    """`keep` columns and ``features`` as an array of doubles, in the given order.

    Rows with a NULL or NaN feature are skipped (``handle_invalid='skip'``) or raise
    (``'error'``).
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_vec", handleInvalid=handle_invalid)
    return assembler.transform(df).select(*keep, vector_to_array("_vec").alias("features"))


def fit_forest(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    categorical: Sequence[str] = (),
    trees: int = 10,
    seed: int = 7,
    prediction_col: str = "predicted",
) -> PipelineModel:
    """Fit a random-forest pipeline on `train` and return it as one model.

    The label and the `categorical` features are numbered by falling frequency, the
    features assembled into a vector, a forest of `trees` trees fitted (Spark's defaults
    otherwise: depth 5, Gini impurity), and predictions mapped back to label strings in
    `prediction_col`. Two training rows are enough, however many values a category has. The training rows are persisted during the fit.
    """
    if label in features or label in categorical:
        raise ValueError(f"the label {label!r} cannot also be a feature")
    train = train.persist()
    try:
        label_model = StringIndexer(
            inputCol=label, outputCol="_label", stringOrderType="frequencyDesc", handleInvalid="keep"
        ).fit(train)
        stages = [label_model]
        inputs = list(features)
        for c in categorical:
            stages.append(
                StringIndexer(
                    inputCol=c, outputCol=f"_{c}_index", stringOrderType="frequencyDesc", handleInvalid="keep"
                )
            )
            # One 0/1 column a value: a category as such would need at least as many training
            # rows as it has values.
            stages.append(OneHotEncoder(inputCol=f"_{c}_index", outputCol=f"_{c}_flags", dropLast=False))
            inputs.append(f"_{c}_flags")
        stages.append(VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="skip"))
        stages.append(
            RandomForestClassifier(
                labelCol="_label", featuresCol="_features", numTrees=trees, seed=seed,
                predictionCol="_prediction", rawPredictionCol="_raw", probabilityCol="_probability",
            )
        )
        stages.append(IndexToString(inputCol="_prediction", outputCol=prediction_col, labels=label_model.labels))
        return Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str], prediction_col: str = "predicted") -> DataFrame:
    """`keep` columns with the predicted label string."""
    return model.transform(df).select(*keep, prediction_col)


def evaluate_predictions(
    scored: DataFrame, train: DataFrame, label: str, label_index: str, prediction: str
) -> DataFrame:
    """(held_out, accuracy, weighted_f1, majority_accuracy) of scored held-out rows.

    `scored` holds the indexed label and the predicted index; `majority_accuracy` is the
    share of held-out rows whose label is the most common label of `train` (ties by
    label), the bar a useful classifier must clear.
    """
    scored = scored.persist()
    try:
        held_out = scored.count()
        metrics = {}
        for metric in ("accuracy", "weightedFMeasure"):
            evaluator = MulticlassClassificationEvaluator(
                labelCol=label_index, predictionCol=prediction, metricName=metric
            )
            metrics[metric] = evaluator.evaluate(scored) if held_out else None
        top = train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc(label)).first()
        majority = (
            scored.agg(F.avg((F.col(label) == F.lit(top[0])).cast("double"))).first()[0]
            if top is not None and held_out
            else None
        )
    finally:
        scored.unpersist()
    spark = train.sparkSession
    return spark.createDataFrame(
        [(held_out, metrics["accuracy"], metrics["weightedFMeasure"], majority)],
        "held_out long, accuracy double, weighted_f1 double, majority_accuracy double",
    )
