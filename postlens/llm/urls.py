"""URL filtering: listed rules first, and for the rest a model of how URLs look.

Rules allow or block a host with its subdomains, from some path on. URLs that a
rule decides are labelled by it; gradient-boosted trees learn from them which
lexical features go with blocked URLs, and judge those that no rule fits.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.storage import Workspace
from postlens.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW), ("com/de/", BLOCK))
# At most about this many labelled URLs train the trees, chosen by id hash.
TRAINING_URLS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "hyphens",
            "parameters", "entropy", "suffix_share", "suffix_blocked")


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path``; both are empty without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def listed(rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does.

    Among rules of equal length, a blocking one comes first.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda rule: (len(rule[0]), rule[1] == BLOCK, rule[0])):
        host, slash, path = text.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add what a URL looks like: lengths, depths, digits, hyphens, parameters and the entropy of its characters."""
    url, length = F.coalesce("url", F.lit("")), F.length(F.coalesce("url", F.lit("")))
    letters = F.filter(F.split(url, ""), lambda x: x != "")
    counts = F.transform(F.array_distinct(letters), lambda x: F.size(F.filter(letters, lambda y: y == x)) / length)
    return pages.withColumns({
        "url_length": length, "host_length": F.length("host"), "path_length": F.length("path"),
        "host_depth": F.regexp_count("host", F.lit(r"\.")), "path_depth": F.regexp_count("path", F.lit("/")),
        "digit_ratio": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), length), F.lit(0.0)),
        "hyphens": F.regexp_count("host", F.lit("-")), "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]*=")),
        "entropy": -F.aggregate(counts, F.lit(0.0), lambda total, share: total + share * F.log2(share)),
        "suffix": F.substring_index("host", ".", -1)})


def with_suffix_statistics(pages: DataFrame, suffixes: DataFrame, usual: float) -> DataFrame:
    """Add how common a host's last label is among labelled URLs, and how often it is blocked there.

    A label that none of them has counts as blocked as often as usual.
    """
    return (pages.join(suffixes, "suffix", "left")
            .withColumns({"suffix_share": F.coalesce("suffix_share", F.lit(0.0)),
                          "suffix_blocked": F.coalesce("suffix_blocked", F.lit(usual))}))


def train_url_model(labelled: DataFrame, work: Workspace) -> tuple[DataFrame, float, GBTClassificationModel | None]:
    """Suffix statistics, the share of blocked URLs and the trees, from ``page_id, url, host, path, verdict``.

    Without URLs of both verdicts there is nothing to learn and no model.
    """
    labelled = labelled.withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    total, usual = labelled.agg(F.count("*"), F.avg("label")).first()
    suffixes = work.save(labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix"))
                         .agg((F.count("*") / F.lit(max(total, 1))).alias("suffix_share"),
                              F.avg("label").alias("suffix_blocked")))
    place = F.pmod(F.xxhash64("page_id", F.lit("urls")), F.lit(1_000_000))
    sample = work.save(lexical_features(labelled.where(place <= 1_000_000 * TRAINING_URLS // max(total, 1))))
    low, high = sample.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return suffixes, usual or 0.0, None
    rows = assembled(with_suffix_statistics(sample, suffixes, usual)).select("features", "label").coalesce(4).persist()
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=7).fit(rows)
    rows.unpersist()
    return suffixes, usual, model


def assembled(pages: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(pages)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_chance`` for every row of ``page_id, url``.

    ``rule`` is the longest listed rule that fits and decides; else the model
    does, blocking from a chance of one half. Where it could learn nothing, it
    allows. A null or malformed URL fits no rule and is judged by its looks.
    """
    work = Workspace(pages.sparkSession, "urls")
    rule, verdict = listed(rules)
    ruled = split_url(pages.select("page_id", "url")).withColumns({"rule": rule, "verdict": verdict})
    suffixes, usual, model = train_url_model(ruled.where("verdict is not null"), work)
    if model is None:
        judged = ruled.withColumn("block_chance", F.lit(0.0))
    else:
        looks = assembled(with_suffix_statistics(lexical_features(ruled), suffixes, usual))
        judged = model.transform(looks).withColumn("block_chance", vector_to_array("probability")[1])
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "verdict", F.when(F.col("block_chance") >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), "block_chance")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
