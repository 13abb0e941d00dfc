"""Quality of binary predictions: ROC area, accuracy and support-weighted F1.

Accuracy and F1 are one group-by over (label, prediction) -- at most four rows
-- folded into one row, so they stay lazy DataFrames and scale with the input.
ROC area needs the scores in order: MLlib's evaluator sorts distinct scores
with a range-partitioned sort and sums per-partition counts, never gathering
rows on one task.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def evaluate_auc(predictions: DataFrame, label_col: str = "label", score_col: str = "rawPrediction",
                 num_bins: int = 0) -> float | None:
    """Area under the ROC curve; ties in score count one half.

    ``num_bins=0`` is exact; a positive value groups the curve into at most that
    many thresholds (MLlib's default is 1,000). Rows without a label or a score
    cannot be ranked and are left out. None when a class is absent.
    """
    scored = (predictions.select(F.col(label_col).cast("double").alias("label"),
                                 F.col(score_col).alias("score"))
              .where(F.col("label").isNotNull() & F.col("score").isNotNull()))
    classes = scored.agg(F.count_if(F.col("label") == 1.0).alias("pos"),
                         F.count_if(F.col("label") == 0.0).alias("neg")).first()
    if not classes["pos"] or not classes["neg"]:
        return None
    if dict(scored.dtypes)["score"] != "vector":
        scored = scored.withColumn("score", F.col("score").cast("double"))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                              metricName="areaUnderROC", numBins=num_bins)
    return float(evaluator.evaluate(scored))


def confusion_counts(predictions: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """One row of true/false positive/negative counts."""
    label = F.col(label_col).cast("double")
    pred = F.col(prediction_col).cast("double")
    return predictions.agg(
        F.count_if((label == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((label == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((label == 0.0) & (pred == 0.0)).alias("tn"),
        F.count_if((label == 1.0) & (pred == 0.0)).alias("fn"),
    )


def evaluate_accuracy(predictions: DataFrame, label_col: str = "label",
                      prediction_col: str = "prediction") -> DataFrame:
    """One row: share of predictions equal to the label (rows with both set); null without any."""
    c = confusion_counts(predictions, label_col, prediction_col)
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return c.select(F.try_divide(F.col("tp") + F.col("tn"), total).cast("double").alias("accuracy"))


def _f1(tp, fp, fn):
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    return F.when(precision + recall > 0,
                  2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))


def evaluate_f1(predictions: DataFrame, label_col: str = "label",
                prediction_col: str = "prediction") -> DataFrame:
    """One row: F1 of each class weighted by its share of labels; null without any row."""
    c = confusion_counts(predictions, label_col, prediction_col)
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    f1_pos = _f1(tp, fp, fn)
    f1_neg = _f1(tn, fn, fp)
    weighted = F.try_divide(f1_pos * (tp + fn) + f1_neg * (tn + fp), total)
    return c.select(weighted.cast("double").alias("f1"))


def rates_from_counts(tp: int, fp: int, tn: int, fn: int) -> dict[str, float | None]:
    """Accuracy and support-weighted F1 from the four confusion counts."""
    total = tp + fp + tn + fn
    if not total:
        return {"accuracy": None, "f1": None}

    def f1(hit: int, false_alarm: int, miss: int) -> float:
        precision = hit / (hit + false_alarm) if hit + false_alarm else 0.0
        recall = hit / (hit + miss) if hit + miss else 0.0
        return 2 * precision * recall / (precision + recall) if precision + recall else 0.0

    weighted = f1(tp, fp, fn) * (tp + fn) / total + f1(tn, fn, fp) * (tn + fp) / total
    return {"accuracy": (tp + tn) / total, "f1": weighted}


def one_value(spark: SparkSession, name: str, value: float | None) -> DataFrame:
    """A one-row, one-column double DataFrame."""
    schema = T.StructType([T.StructField(name, T.DoubleType())])
    return spark.createDataFrame([(value,)], schema)
