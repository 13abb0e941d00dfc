"""Ingestion: raw statuses to flat messages, and topic entries to archive posts.

Every operator here is row-local (no shuffle), so it runs unchanged on batch
tables and on streams, and its cost grows linearly with the input.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import with_html_text
from postlens.functions.time import parse_iso_instant
from postlens.schemas import MESSAGE, POST_COLUMNS

# Keywords tracked by the feed filter, and the languages it accepts.
DEFAULT_KEYWORDS = ("data", "ai", "cloud", "spark")
DEFAULT_LANGS = ("en", "fr", "und")

# Where ingestion sends accepted posts and rejected statuses.
POSTS_TOPIC, ERRORS_TOPIC = "social_posts", "social_errors"

# Reasons given to rejected input.
MISSING_ID = "missing_id"
BAD_TIME = "bad_time"
CORRUPT = "corrupt"


# --------------------------------------------------------------------------- statuses

def _expand_once(row: Column) -> Column:
    """Expand a struct of derived fields into columns through a generator.

    Filters on the derived fields (a usable time, a present id, a keyword in
    the text) cannot be pushed below a generator, so each expensive derivation
    (JSON parsing, HTML conversion) runs once per row; through a plain
    projection the optimizer would copy it into the filter and run it twice.
    """
    return F.inline(F.array(row))


def status_reject_reason(statuses: DataFrame) -> Column:
    """Why a raw status is rejected, or null when it is valid.

    A null id is ``missing_id``; otherwise a non-null ``created_at`` that is not
    an ISO-8601 date-time is ``bad_time``. A null time is valid.
    """
    bad_time = F.col("created_at").isNotNull() & parse_iso_instant(F.col("created_at")).isNull()
    return (F.when(F.col("id").isNull(), F.lit(MISSING_ID))
             .when(bad_time, F.lit(BAD_TIME)))


def status_language(col: Column) -> Column:
    """A status language with null or '' read as 'und'."""
    return F.when(col.isNull() | (col == ""), F.lit("und")).otherwise(col)


def normalize_status(statuses: DataFrame, ingest_time: Column | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Flatten nested statuses to the ten message fields, with defaults, followed by the columns ``keep``.

    ``created_at`` becomes a UTC instant (a missing offset is UTC); a null time
    takes ``ingest_time``, by default the row's ``received_at``, so reruns agree.
    Unparseable text gives null. Language null or '' is 'und', content null is
    '', tag names null are '', a null tag list is [] and null counts are 0.
    """
    fallback = ingest_time if ingest_time is not None else F.col("received_at")
    parsed = parse_iso_instant(F.col("created_at"))
    statuses = with_html_text(statuses, "content", "__content_text")
    fields = F.struct(
        F.col("id"),
        F.when(F.col("created_at").isNull(), fallback).otherwise(parsed).alias("created_at"),
        F.col("account.acct").alias("username"),
        F.col("account.id").alias("user_id"),
        status_language(F.col("language")).alias("language"),
        F.coalesce(F.col("content"), F.lit("")).alias("content_html"),
        F.col("__content_text").alias("content"),
        F.coalesce(F.transform("tags", lambda t: F.coalesce(t["name"], F.lit(""))),
                   F.array().cast("array<string>")).alias("hashtags"),
        F.coalesce(F.col("favourites_count"), F.lit(0)).alias("favourites"),
        F.coalesce(F.col("reblogs_count"), F.lit(0)).alias("reblogs"),
        *keep,
    )
    return statuses.select(fields.alias("m")).select("m.*")


def dead_letter_statuses(statuses: DataFrame) -> DataFrame:
    """Rejected statuses with ``id, received_at, reason, payload``.

    ``payload`` is the whole original row as JSON text, nulls kept.
    """
    reason = status_reject_reason(statuses)
    payload = F.to_json(F.struct(*[F.col(c) for c in statuses.columns]),
                        {"ignoreNullFields": "false"})
    return (statuses.select("id", "received_at", reason.alias("reason"), payload.alias("payload"))
            .where(F.col("reason").isNotNull()))


def valid_statuses(statuses: DataFrame) -> DataFrame:
    """Statuses that pass validation (the complement of ``dead_letter_statuses``)."""
    return statuses.where(status_reject_reason(statuses).isNull())


def dead_letter(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw statuses into ``(valid statuses, rejected rows with reason and payload)``."""
    return valid_statuses(statuses), dead_letter_statuses(statuses)


def _normalised(values: Iterable[str], lower: bool) -> list[str]:
    out = []
    for value in values:
        value = value.strip()
        if value:
            out.append(value.lower() if lower else value)
    return out


def keyword_filter(df: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                   text_col: str = "content", tags_col: str = "hashtags") -> DataFrame:
    """Keep rows whose lower-cased text contains a keyword or whose tag equals one.

    Keywords are trimmed and lower-cased and blanks dropped; an empty list keeps
    every row. Text matching is by substring ('ai' matches 'said'), tag matching
    is exact after lower-casing ('openai' does not match 'ai').
    """
    words = _normalised(keywords, lower=True)
    if not words:
        return df
    # The text is usually derived (HTML converted by a Python UDF); through a
    # generator the filter stays above that derivation instead of being copied
    # below it, so each body is converted, and lower-cased, once.
    columns = df.columns
    lowered = "__keyword_text"
    df = df.select(_expand_once(F.struct(*[F.col(c) for c in columns],
                                         F.lower(F.col(text_col)).alias(lowered))))
    in_text = F.lit(False)
    for word in words:
        in_text = in_text | F.coalesce(F.col(lowered).contains(word), F.lit(False))
    wanted = F.array(*[F.lit(w) for w in words])
    in_tags = F.coalesce(
        F.exists(F.col(tags_col), lambda tag: F.array_contains(wanted, F.lower(tag))),
        F.lit(False))
    return df.where(in_text | in_tags).select(*columns)


def matched_keywords(text: Column, tags: Column, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> Column:
    """The keywords that a post matches, as ``keyword_filter`` matches them."""
    lowered = F.transform(tags, lambda tag: F.lower(tag))
    return F.array_compact(F.array(*(
        F.when(F.lower(text).contains(word) | F.coalesce(F.array_contains(lowered, word), F.lit(False)), F.lit(word))
        for word in _normalised(keywords, lower=True))))


def language_condition(language: Column, langs: Iterable[str] = DEFAULT_LANGS) -> Column:
    """True when ``language`` equals an allow-list entry exactly (always, for an empty list)."""
    allowed = _normalised(langs, lower=False)
    if not allowed:
        return F.lit(True)
    return F.coalesce(language.isin(allowed), F.lit(False))


def language_filter(df: DataFrame, langs: Iterable[str] = DEFAULT_LANGS,
                    col: str = "language") -> DataFrame:
    """Keep rows whose language equals an allow-list entry exactly.

    Entries are trimmed and blanks dropped; an empty list keeps every row.
    Matching is case-sensitive with no region folding: 'EN' and 'en-GB' fail.
    """
    return df.where(language_condition(F.col(col), langs))


def feed_ingest(statuses: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                langs: Iterable[str] = DEFAULT_LANGS,
                ingest_time: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw statuses to ``(accepted messages, rejected rows)``.

    Validation comes first, then the language filter on the raw status (a
    cheap comparison, so HTML is converted only for statuses in a wanted
    language) and the keyword filter on the converted text. Processing never
    stops at a bad row: it is routed to the rejected output with its reason
    and payload.
    """
    wanted = valid_statuses(statuses).where(language_condition(status_language(F.col("language")), langs))
    accepted = keyword_filter(normalize_status(wanted, ingest_time), keywords)
    return accepted, dead_letter_statuses(statuses)


def current_posts(statuses: DataFrame) -> DataFrame:
    """One archive row and ``received_at`` per post, from its latest valid delivery.

    The feed delivers a status again when it is edited, and sometimes for no
    reason. All columns come from the delivery with the greatest
    ``received_at``; among several of the same time the greatest row wins,
    compared column by column with null lowest, so any order of the rows gives
    the same result. Deliveries are compared before the shuffle too, so a post
    delivered very often costs one row per task.
    """
    rows = normalize_status(valid_statuses(statuses), keep=("received_at",))
    columns = [{"language": "lang", "content": "content_txt"}.get(c, c) for c in rows.columns]
    rows = rows.toDF(*columns).select(*POST_COLUMNS, "received_at")
    latest = F.max(F.struct(F.col("received_at").alias("at"), F.struct(*rows.columns).alias("row")))
    return rows.groupBy(F.col("id").alias("key")).agg(latest.alias("latest")).select("latest.row.*")


def topic_entries(statuses: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                  langs: Iterable[str] = DEFAULT_LANGS) -> DataFrame:
    """What ingestion publishes: ``topic, value`` of every accepted post and every rejected status.

    Posts are messages on POSTS_TOPIC. A rejected status is a JSON object on
    ERRORS_TOPIC with its reason as ``error``, and ``id``, ``received_at`` and
    ``payload``. Valid statuses that the filters drop give nothing.
    """
    accepted, rejected = feed_ingest(statuses, keywords, langs)
    error = F.to_json(F.struct(F.col("reason").alias("error"), "id", "received_at", "payload"),
                      {"ignoreNullFields": "false"})
    return (serialize_messages(accepted).select(F.lit(POSTS_TOPIC).alias("topic"), "value")
            .unionByName(rejected.select(F.lit(ERRORS_TOPIC).alias("topic"), error.alias("value"))))


# --------------------------------------------------------------------------- messages

def serialize_messages(messages: DataFrame, lang_col: str = "language",
                       text_col: str = "content") -> DataFrame:
    """Flat messages to one ``value`` column of UTF-8 JSON text, nulls kept.

    Keys are the ten message fields; ``created_at`` is ISO-8601 text of the UTC
    instant with its offset, or null.
    """
    created = F.date_format(F.col("created_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    record = F.struct(
        F.col("id").alias("id"),
        created.alias("created_at"),
        F.col("username"), F.col("user_id"),
        F.col(lang_col).alias("language"),
        F.col("content_html"),
        F.col(text_col).alias("content"),
        F.col("hashtags"), F.col("favourites"), F.col("reblogs"),
    )
    return messages.select(F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))


def publish_messages(posts: DataFrame) -> DataFrame:
    """Archive posts to topic messages (``lang`` is sent as ``language``)."""
    return serialize_messages(posts, lang_col="lang", text_col="content_txt")


def _payload_text(entries: DataFrame) -> Column:
    return F.col("value").cast("string") if dict(entries.dtypes)["value"] == "binary" else F.col("value")


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_payloads(entries: DataFrame, keep: Iterable[str]) -> DataFrame:
    """``keep``, the ``payload`` text and ``m``, its message fields; null unless it is one complete JSON object.

    Parsed as the only element of an array, a payload with anything after its
    object is no element or several. That parser turns whatever stands where text
    is declared into text, so ``kinds``, the types as sent, decides: a text field
    sent as another type is null, and so is a tag list that holds anything but
    text and nulls.
    """
    text = _payload_text(entries)
    several = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(MESSAGE), STRICT_JSON)
    kinds = F.concat(F.lit(" "), F.substring(F.schema_of_variant(F.try_parse_json(text)), len("OBJECT<") + 1, 1 << 20))
    row = F.struct(text.alias("payload"), several.alias("several"), kinds.alias("kinds"))

    def field(name: str, kind: T.DataType) -> Column:
        sent = {T.StringType(): ("STRING",), T.ArrayType(T.StringType()): ("ARRAY<STRING>", "ARRAY<VOID>")}.get(kind)
        if sent is None:
            return F.col("found")[name]
        listed = reduce(or_, (F.col("kinds").contains(f" {name}: {one}") for one in sent))
        # An object within the payload may have fields of the same names.
        alone = F.schema_of_variant(F.try_variant_get(F.try_parse_json("payload"), f"$.{name}", "variant"))
        fits = F.when(F.col("kinds").contains("OBJECT<"), alone.isin(*sent)).otherwise(listed)
        # No types are known where a name occurs twice; the last one counts then.
        return F.when(F.col("kinds").isNull() | fits, F.col("found")[name])

    fields = F.struct(*(field(f.name, f.dataType).alias(f.name) for f in MESSAGE))
    return (entries.select(*keep, _expand_once(row))
            .withColumn("found", F.when(F.size("several") == 1, F.get("several", F.lit(0))))
            .select(*keep, "payload", F.when(F.col("found").isNotNull(), fields).alias("m")))


def decode_messages(entries: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Parse each entry's JSON payload into the ten message fields, permissively.

    Fields are taken by name; a field of the wrong JSON type is null while the
    others survive, and a payload that is not a JSON object gives ten nulls.
    Nothing is dropped and nothing raises.
    """
    keep = [c for c in keep if c in entries.columns]
    return _parse_payloads(entries, keep).select(*keep, "m.*")


def to_posts(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Decoded messages to archive rows.

    The time must be ISO-8601 with 'Z' or an offset; anything else is null, never
    an error. A null language is 'und' ('' stays ''), ``content`` is renamed
    ``content_txt``.
    """
    keep = [c for c in keep if c in messages.columns]
    return messages.select(
        *keep,
        F.col("id"),
        parse_iso_instant(F.col("created_at"), offset_required=True).alias("created_at"),
        F.col("username"), F.col("user_id"),
        F.coalesce(F.col("language"), F.lit("und")).alias("lang"),
        F.col("content").alias("content_txt"),
        F.col("content_html"), F.col("hashtags"),
        F.col("favourites"), F.col("reblogs"),
    )


def route_messages(entries: DataFrame) -> DataFrame:
    """Decode topic entries once and tag each with its reject reason.

    Columns: ``partition, offset, payload``, the ten message fields and
    ``reason``: ``corrupt`` when the payload is not a complete JSON object,
    else ``missing_id`` when its id is absent or null, else null (usable).
    ``payload`` is kept only for rejected entries, so a persisted batch holds
    the raw text of the few bad entries, not of every entry. Split it with
    ``usable_posts`` and ``quarantined``.
    """
    expanded = _parse_payloads(entries, ("partition", "offset"))
    reason = F.when(F.col("m").isNull(), F.lit(CORRUPT)).when(F.col("m.id").isNull(), F.lit(MISSING_ID))
    return expanded.select("partition", "offset",
                           F.when(reason.isNotNull(), F.col("payload")).alias("payload"),
                           "m.*", reason.alias("reason"))


def usable_posts(routed: DataFrame) -> DataFrame:
    """Archive rows of the usable entries of ``route_messages``."""
    return to_posts(routed.where(F.col("reason").isNull()))


def quarantined(routed: DataFrame) -> DataFrame:
    """Rejected entries of ``route_messages`` with ``partition, offset, reason, payload``."""
    return (routed.where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "payload"))


def dead_letter_messages(entries: DataFrame) -> DataFrame:
    """Topic entries that are not usable post messages, with reason and payload."""
    return quarantined(route_messages(entries))


def archive_rows(posts: DataFrame) -> DataFrame:
    """Project to the archive's ten columns in order."""
    return posts.select(*POST_COLUMNS)
