"""Declared schemas of every table and message the package reads or writes."""

from pyspark.sql import types as T

# A raw status as landed from the public feed.
STATUS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("edited_at", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("visibility", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("account", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("acct", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("bot", T.BooleanType()),
    ])),
    T.StructField("tags", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]))),
    T.StructField("favourites_count", T.IntegerType()),
    T.StructField("reblogs_count", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

# The flat ten-field post message carried by the topic (JSON text).
MESSAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("content_html", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("favourites", T.IntegerType()),
    T.StructField("reblogs", T.IntegerType()),
])

MESSAGE_FIELDS = [f.name for f in MESSAGE.fields]

# A normalised message before serialisation: the time is already an instant.
FLAT_MESSAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    *MESSAGE.fields[2:],
])

# One entry of the message topic, as a Kafka source or a landed dump gives it.
TOPIC_ENTRY = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# The post archive: input of the batch reports and of scoring.
POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("username", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("content_txt", T.StringType()),
    T.StructField("content_html", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("favourites", T.IntegerType()),
    T.StructField("reblogs", T.IntegerType()),
])

POST_COLUMNS = [f.name for f in POST.fields]

# The labelled corpus in its six-column headerless layout.
LABELED = T.StructType([
    T.StructField("target", T.IntegerType()),
    T.StructField("ids", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
])

# A scored post, as stored by the scoring job.
SCORED_POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("username", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label_bin", T.IntegerType()),
    T.StructField("prob_pos", T.DoubleType()),
    T.StructField("label_str", T.StringType()),
])

# Scores as the scoring runs store them: one row per post and run.
POST_SCORE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("username", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("prob_pos", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

# The exported daily sentiment report.
SENTIMENT_DAILY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("n_posts", T.LongType()),
    T.StructField("n_pos", T.LongType()),
    T.StructField("n_neg", T.LongType()),
    T.StructField("n_neu", T.LongType()),
    T.StructField("avg_prob_pos", T.DoubleType()),
])

# The exported sentiment distribution and top hashtags.
LABEL_COUNT = T.StructType([T.StructField("label_str", T.StringType()), T.StructField("n", T.LongType())])
HASHTAG_COUNT = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("n", T.LongType())])

# The exported daily volume report.
POSTS_PER_DAY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("posts_count", T.LongType()),
])


def require_columns(df, schema: T.StructType) -> None:
    """Raise when ``df`` lacks a column that ``schema`` declares."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
