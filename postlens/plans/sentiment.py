"""Sentiment jobs: corpus features, training, evaluation, scoring and rollups.

The corpus is ``labeled_posts`` (target 0 negative, 4 positive); posts to
score come from ``posts_archive``. Models are saved under the session's shared
folder, one per corpus folder, and reused by the scoring jobs.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import clean_text_col
from postlens.operators import evaluation as E
from postlens.operators import sentiment as S
from postlens.operators.reports import top_hashtags
from postlens.plans.common import prepare
from postlens.schemas import HASHTAG_COUNT, LABEL_COUNT, POST_SCORE, SCORED_POST, SENTIMENT_DAILY
from postlens.session import run_dir, shared_dir, table_dir
from postlens.sources.corpus import read_labeled
from postlens.sources.report_files import export_report_csv, read_report_csv
from postlens.sources.tables import path_exists, read_posts, read_table, table_path, write_table
from postlens.streaming.sinks import BATCH_ID, read_batches, write_batch

SCORED_TABLE = "posts_sentiment"
# Bumped whenever the pipeline's stages or parameters change, so a model saved
# by an older version is never loaded for scoring.
PIPELINE_VERSION = "clean-tokens-stopwords-tf262144-idf-lr30-v1"
DAILY_VIEW = "v_sentiment_daily"


def _corpus(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    if keep:
        raw = spark.read.parquet(table_path(data_dir, "labeled_posts")).select("target", "text", *keep)
    else:
        raw = read_labeled(spark, table_path(data_dir, "labeled_posts"))
    return S.binarize_labels(raw, keep=keep)


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on the corpus of ``data_dir`` is kept."""
    key = hashlib.sha1(f"{PIPELINE_VERSION}|{data_dir.rstrip('/')}".encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/postlens-models/sentiment-{key}"


# --------------------------------------------------------------------------- features

def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with a negative or positive target, as labels 0 and 1."""
    prepare(spark)
    return _corpus(spark, data_dir)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus text without links, mentions and hashtags, lower-cased."""
    prepare(spark)
    return _corpus(spark, data_dir).withColumn("clean", clean_text_col(F.col("text")))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned corpus text split into word tokens."""
    prepare(spark)
    return S.tokenize(_corpus(spark, data_dir)).select("label", "clean", "tokens")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus tokens without English stop words."""
    prepare(spark)
    return S.remove_stopwords(_corpus(spark, data_dir)).select("label", "tokens", "filtered")


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts per corpus row."""
    prepare(spark)
    return S.hashed_tf(_corpus(spark, data_dir))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of every filtered corpus term."""
    prepare(spark)
    return S.idf_weights(_corpus(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors of every corpus row, IDF fitted on all of them."""
    prepare(spark)
    return S.tfidf_features(_corpus(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row tagged 'train' or 'test' by the seeded 80/20 split."""
    prepare(spark)
    return S.tag_split(_corpus(spark, data_dir))


def sample_corpus(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A seeded Bernoulli sample of the corpus."""
    prepare(spark)
    return S.sample_rows(_corpus(spark, data_dir), fraction, seed=42)


# --------------------------------------------------------------------------- training

def evaluate_model(model: PipelineModel, test: DataFrame) -> dict[str, float | None]:
    """ROC area (from raw scores), accuracy and weighted F1 on ``test``.

    Predictions are persisted once; one aggregation gives the four confusion
    counts behind accuracy and F1, and the ROC area is MLlib's exact sort-based
    computation.
    """
    predictions = model.transform(test).select("label", "rawPrediction", "prediction")
    predictions = predictions.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = E.confusion_counts(predictions).first()
        rates = E.rates_from_counts(counts["tp"], counts["fp"], counts["tn"], counts["fn"])
        auc = E.evaluate_auc(predictions, score_col="rawPrediction")
    finally:
        predictions.unpersist()
    return {"auc": auc, **rates}


def train_and_save(corpus: DataFrame, path: str | None, seed: int = 42, max_iter: int = 30,
                   reg_param: float = 0.001, split_key: str | None = None) -> tuple[PipelineModel, dict]:
    """Split 80/20, fit on the training part, evaluate on the test part, save.

    The tagged corpus is persisted once; the counts, the fit and the evaluation
    read their part of it. The saved model
    replaces any earlier one at ``path`` (None: evaluate only, save nothing). With ``split_key`` (a column) the
    split is keyed instead: the same rows on any layout, and repeated rows sharing a key stay on one side.
    """
    tagged = S.tag_split(corpus, seed=seed, key=split_key).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = (tagged.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    try:
        n_train, n_test = train.count(), test.count()
        model = S.train_sentiment(train, max_iter, reg_param)
        metrics = evaluate_model(model, test)
        metrics["n_train"], metrics["n_test"] = n_train, n_test
        if path is not None:
            S.save_model(model, path)
    finally:
        tagged.unpersist()
    return model, metrics


TRAIN_SCHEMA = T.StructType([
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])


def sentiment_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus, report held-out quality, save the model."""
    prepare(spark)
    _, m = train_and_save(_corpus(spark, data_dir), model_path(spark, data_dir))
    return spark.createDataFrame([(m["n_train"], m["n_test"], m["auc"], m["accuracy"], m["f1"])],
                                 TRAIN_SCHEMA)


def cross_validate(corpus: DataFrame, reg_params: tuple[float, ...], folds: int = 5, seed: int = 42,
                   max_iter: int = 30) -> dict[float, float | None]:
    """Mean ROC area per L2 penalty over ``folds`` parts of the corpus, each scored by a model of the others.

    Equal texts share a part, so no text is scored by a model that has seen it.
    Words are counted once for all fits, term weights once for each part, and the
    penalties are tried side by side. The fits see only buckets that the corpus
    uses. A part with only one label has no area and is left out.
    """
    part = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(folds)).alias("part")
    hashed = S.hashing_tf().transform(S.remove_stopwords(corpus)).select("label", "rawFeatures", part)
    counted = S.used_buckets(hashed).persist(StorageLevel.MEMORY_AND_DISK)
    areas: dict[float, list[float]] = {reg_param: [] for reg_param in reg_params}
    try:
        sizes = {(row.part, row.label): row["count"] for row in counted.groupBy("part", "label").count().collect()}
        for held in range(folds):
            if not all(sizes.get((held, label)) and any(sizes.get((other, label)) for other in range(folds) if other != held)
                       for label in (0.0, 1.0)):
                continue
            weights = S.idf().fit(counted.where(F.col("part") != held))
            weighted = weights.transform(counted).select("label", "part", "features").persist(StorageLevel.MEMORY_AND_DISK)

            def area(reg_param: float) -> float | None:
                model = S.classifier(max_iter, reg_param).fit(weighted.where(F.col("part") != held))
                return E.evaluate_auc(model.transform(weighted.where(F.col("part") == held)))

            weighted.count()
            with ThreadPoolExecutor(len(reg_params)) as pool:
                for reg_param, found in zip(reg_params, pool.map(area, reg_params)):
                    areas[reg_param].append(found)
            weighted.unpersist()
    finally:
        counted.unpersist()
    return {reg_param: sum(found) / len(found) if found else None for reg_param, found in areas.items()}


TUNING_SCHEMA = "reg_param double, n_scored bigint, auc double, chosen boolean"


def tune_and_save(corpus: DataFrame, path: str, reg_params: tuple[float, ...] = (0.001, 0.01, 0.1)) -> DataFrame:
    """Choose the L2 penalty by cross-validation and save the model of the whole corpus fitted with it.

    The greatest area wins, ties go to the larger penalty. Returns one row per
    penalty. A corpus without rows gives no model.
    """
    areas = cross_validate(corpus, reg_params)
    best = max(reg_params, key=lambda reg_param: (areas[reg_param] or 0, reg_param))
    scored = corpus.count()
    if scored:
        S.save_model(S.train_sentiment(corpus, reg_param=best), path)
    return corpus.sparkSession.createDataFrame(
        [(reg_param, scored, area, reg_param == best) for reg_param, area in areas.items()], TUNING_SCHEMA)


def sentiment_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the classifier on the labelled corpus; the model is saved beside the untuned one."""
    prepare(spark)
    return tune_and_save(_corpus(spark, data_dir), f"{model_path(spark, data_dir)}-tuned")


SAMPLED_SCHEMA = T.StructType([T.StructField("n_sample", T.LongType()), *TRAIN_SCHEMA.fields])


def sampled_training(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Train and evaluate on a seeded sample of the corpus."""
    prepare(spark)
    sample = S.sample_rows(_corpus(spark, data_dir), fraction, seed=42)
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_sample = sample.count()
        _, m = train_and_save(sample, None)
    finally:
        sample.unpersist()
    return spark.createDataFrame(
        [(n_sample, m["n_train"], m["n_test"], m["auc"], m["accuracy"], m["f1"])], SAMPLED_SCHEMA)


def trained_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The model saved for this corpus, trained and saved first when there is none."""
    path = model_path(spark, data_dir)
    if not path_exists(spark, path):
        train_and_save(_corpus(spark, data_dir), path)
    return S.load_model(path)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save twice to one path, load, and score the test part with both models."""
    prepare(spark)
    corpus = _corpus(spark, data_dir, keep=("ids",))
    train, test = S.train_test_split(corpus, seed=42)
    fitted = S.train_sentiment(train)
    path = f"{run_dir(spark, 'model_roundtrip')}/model"
    S.save_model(fitted, path)
    S.save_model(fitted, path)
    loaded = S.load_model(path)
    before = fitted.transform(test).select(
        "ids", "label", "text", S.positive_probability(None).alias("prob_before"))
    return loaded.transform(before).select(
        "ids", "text", "prob_before", S.positive_probability(None).alias("prob_after"))


# --------------------------------------------------------------------------- scoring

def score_and_store(spark: SparkSession, model: PipelineModel, posts: DataFrame, path: str) -> DataFrame:
    """Score posts and overwrite the scored table at ``path``; return its rows."""
    write_table(S.score_posts(model, posts), path, mode="overwrite")
    return spark.read.parquet(path)


def sentiment_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived post that has text with the saved model."""
    prepare(spark)
    path = f"{table_dir(spark, data_dir, 'sentiment_score_job')}/{SCORED_TABLE}"
    return score_and_store(spark, trained_model(spark, data_dir), read_posts(spark, data_dir), path)


def sentiment_daily_from_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus to model to scored archive to the daily sentiment view."""
    prepare(spark)
    model = trained_model(spark, data_dir)
    path = f"{table_dir(spark, data_dir, 'sentiment_daily_from_model')}/{SCORED_TABLE}"
    scored = score_and_store(spark, model, read_posts(spark, data_dir), path)
    S.sentiment_daily(scored).createOrReplaceTempView(DAILY_VIEW)
    return spark.table(DAILY_VIEW)


def stored_scores(spark: SparkSession, path: str) -> DataFrame:
    """The scores of all scoring runs at ``path``, under the schema of stored scores."""
    return read_batches(spark, path, POST_SCORE)


def append_new_scores(spark: SparkSession, model: PipelineModel, posts: DataFrame, path: str, run: int,
                      scored_at: Column | None = None) -> DataFrame:
    """Score the posts that no other run at ``path`` has scored, and add them there as run ``run``.

    Each run has its own folder, so earlier scores stay as they are. A run that
    stopped midway can be repeated under its number: it then replaces what it
    had written and nothing else. Returns the run's rows, with text and labels.
    """
    earlier = read_batches(spark, path, POST_SCORE, with_batch_id=True).where(F.col(BATCH_ID) != run)
    new = S.score_posts(model, S.unscored_posts(posts, earlier))
    write_batch(new.withColumn("scored_at", F.current_timestamp() if scored_at is None else scored_at), path, run)
    return read_batches(spark, path, SCORED_POST, with_batch_id=True).where(F.col(BATCH_ID) == run).drop(BATCH_ID)


def score_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archived posts that are not among the stored scores ``post_scores``, and add them."""
    prepare(spark)
    path = f"{run_dir(spark, 'score_new_posts')}/post_scores"
    write_batch(read_table(spark, data_dir, "post_scores", POST_SCORE), path, 0)
    return append_new_scores(spark, trained_model(spark, data_dir), read_posts(spark, data_dir), path, run=1)


# --------------------------------------------------------------------------- reports

def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How posts on each hashtag feel, by their latest stored scores."""
    prepare(spark)
    return S.sentiment_by_hashtag(read_table(spark, data_dir, "post_scores", POST_SCORE), read_posts(spark, data_dir))


def score_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each scoring run changed the labels of posts scored before."""
    prepare(spark)
    return S.score_run_changes(read_table(spark, data_dir, "post_scores", POST_SCORE))


CHARTS = {"sentiment_dist": LABEL_COUNT, "sentiment_daily": SENTIMENT_DAILY, "top_hashtags": HASHTAG_COUNT}


def export_charts(scores: DataFrame, posts: DataFrame, out_dir: str, top: int = 30, min_count: int = 1) -> None:
    """Write the data behind the charts as CSV, one folder per name in CHARTS, replacing earlier exports.

    ``scores`` has one labelled row per post. Every report is small: a row per
    label, per day and per top tag.
    """
    reports = {"sentiment_dist": S.sentiment_distribution(scores), "sentiment_daily": S.sentiment_daily(scores),
               "top_hashtags": top_hashtags(posts, n=top, min_count=min_count)}
    for name, report in reports.items():
        export_report_csv(report, f"{out_dir.rstrip('/')}/{name}", single_file=True)


def chart_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three chart exports from the stored scores and the archive, loaded back as one table."""
    prepare(spark)
    out = table_dir(spark, data_dir, "chart_export_job")
    scores = S.latest_scores(read_table(spark, data_dir, "post_scores", POST_SCORE)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        export_charts(scores, read_posts(spark, data_dir), out)
    finally:
        scores.unpersist()
    dist, daily, tags = (read_report_csv(spark, f"{out}/{name}", schema).withColumn("chart", F.lit(name))
                         for name, schema in CHARTS.items())
    return (dist.withColumnRenamed("label_str", "name")
            .unionByName(daily.withColumnRenamed("n_posts", "n"), allowMissingColumns=True)
            .unionByName(tags.withColumnRenamed("hashtag", "name"), allowMissingColumns=True)
            .select("chart", "day", "name", "n", "n_pos", "n_neg", "n_neu", "avg_prob_pos"))


# ----------------------------------------------------------------------------- SQL
# Corpus preparation stated in plain SQL over ``labeled_posts``.

_LATEST_SCORES = """
WITH latest AS (
  SELECT id, arg_max(struct_pack(at := created_at, p := prob_pos), scored_at) AS l FROM post_scores GROUP BY id),
scores AS (
  SELECT id, CAST(l.at AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN NOT isnan(l.p) THEN l.p END AS prob,
         CASE WHEN l.p IS NULL OR isnan(l.p) THEN 'neutral' WHEN l.p >= 0.55 THEN 'positive'
              WHEN l.p <= 0.45 THEN 'negative' ELSE 'neutral' END AS label
  FROM latest)
"""

_LABEL_COUNTS = """count(*) AS n_posts, count(*) FILTER (WHERE label = 'positive') AS n_pos,
  count(*) FILTER (WHERE label = 'negative') AS n_neg, count(*) FILTER (WHERE label = 'neutral') AS n_neu,
  avg(prob) AS avg_prob_pos"""

SENTIMENT_BY_HASHTAG_SQL = _LATEST_SCORES + f"""
SELECT hashtag, {_LABEL_COUNTS}
FROM (SELECT DISTINCT id, lower(tag) AS hashtag
      FROM (SELECT id, unnest(hashtags) AS tag FROM posts_archive) WHERE tag <> '')
JOIN scores USING (id) GROUP BY hashtag
"""

SCORE_RUN_CHANGES_SQL = """
WITH runs AS (SELECT DISTINCT id, scored_at, prob_pos AS p,
         CASE WHEN prob_pos IS NULL OR isnan(prob_pos) THEN 'neutral' WHEN prob_pos >= 0.55 THEN 'positive'
              WHEN prob_pos <= 0.45 THEN 'negative' ELSE 'neutral' END AS label FROM post_scores),
pairs AS (SELECT scored_at, label, lag(label) OVER w AS label_before, p - lag(p) OVER w AS change
          FROM runs WINDOW w AS (PARTITION BY id ORDER BY scored_at))
SELECT scored_at AT TIME ZONE 'UTC' AS scored_at, label_before, label AS label_after, count(*) AS n_posts,
       avg(change) FILTER (WHERE NOT isnan(change)) AS avg_change
FROM pairs GROUP BY 1, 2, 3
"""

CHART_EXPORT_SQL = _LATEST_SCORES + f"""
SELECT 'sentiment_dist' AS chart, CAST(NULL AS DATE) AS day, label AS name, count(*) AS n, NULL AS n_pos,
       NULL AS n_neg, NULL AS n_neu, NULL AS avg_prob_pos FROM scores GROUP BY label
UNION ALL
SELECT 'sentiment_daily', day, NULL, n_posts, n_pos, n_neg, n_neu, avg_prob_pos
FROM (SELECT day, {_LABEL_COUNTS} FROM scores GROUP BY day)
UNION ALL
SELECT 'top_hashtags', NULL, hashtag, n, NULL, NULL, NULL, NULL
FROM (SELECT lower(tag) AS hashtag, count(*) AS n FROM (SELECT unnest(hashtags) AS tag FROM posts_archive)
      WHERE tag <> '' GROUP BY 1 ORDER BY n DESC, hashtag LIMIT 30)
"""

BINARIZE_LABELS_SQL = """
SELECT CASE WHEN target = 4 THEN 1.0 ELSE 0.0 END AS label, text
FROM labeled_posts WHERE target IN (0, 4) AND text IS NOT NULL
"""

CLEAN_TEXT_SQL = """
SELECT CASE WHEN target = 4 THEN 1.0 ELSE 0.0 END AS label, text,
       lower(regexp_replace(regexp_replace(text, 'http[^ \\t\\n\\x0B\\f\\r]+', ' ', 'g'),
                            '[@#][^ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) AS clean
FROM labeled_posts WHERE target IN (0, 4) AND text IS NOT NULL
"""
