"""Near-duplicate documents: MinHash signatures joined by a multi-index on Hamming distance.

A document is the set of its word shingles. Its signature has SYMBOLS minimum
hashes of 16 bits each, in chunks of four. Two signatures that differ in at most
MAX_DIFFERENT symbols have, by the pigeonhole principle, a chunk with at most one
difference, so they share one of that chunk's four keys with one symbol left out.
All pairs within that distance are thus found without comparing all documents;
links are then confirmed on the full sets. At the similarity 0.85 a pair exceeds
the distance once in about 100,000 times, less often above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.storage import Workspace
from postlens.llm.textbytes import LOWER, hash_spans, mix, row_blocks, words
from postlens.sources.tables import read_table

CHUNKS, CHUNK_SYMBOLS = 8, 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# One error in each chunk, and all but one chunk with another.
MAX_DIFFERENT = 2 * CHUNKS - 1
SEEDS = mix(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64)).reshape(2, SYMBOLS, 1) | np.uint64(1)
# 64-bit words of a set's parity map.
PARITY_WORDS = 8
# Up to this many ids of compared documents are broadcast to pick their texts; beyond, the texts are joined by id.
BROADCAST_IDS = 1_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` lower-cased words, as sorted hashes.

    A text with fewer words is one shingle; one without words has none.
    """
    places = mix(np.arange(101, 101 + size, dtype=np.uint64))
    for _, _, data, offsets in row_blocks(column):
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        hashes = hash_spans(data, starts, ends)
        for begin, end in zip(first[:-1], first[1:]):
            own = hashes[begin:end]
            if len(own) > size:
                own = np.lib.stride_tricks.sliding_window_view(own, size)
            elif len(own):
                own = own[None, :]
            else:
                yield own
                continue
            yield np.unique(mix((own * places[:own.shape[1]]).sum(axis=1, dtype=np.uint64)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """SYMBOLS minimum hashes of 16 bits, four to a 64-bit chunk."""
    least = np.full((SYMBOLS, 1), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        values = (shingles[None, at:at + 4096] ^ SEEDS[0]) * SEEDS[1]
        least = np.minimum(least, values.min(axis=1, keepdims=True))
    return (mix(least) & np.uint64(0xFFFF)).astype("<u2").ravel().view("<i8")


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit.

    The maps of two sets differ in no more bits than the sets differ in shingles.
    """
    falls = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((falls & 1).astype(np.uint8)).view(np.int64)


def sign_documents(docs: DataFrame, size: int) -> DataFrame:
    """From ``doc_id, text`` to ``doc_id, n_shingles, content, signature``; equal sets have equal ``content``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, contents, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                # Two sums of mixed hashes stand for the set: 128 bits.
                sums = [int(mix(shingles ^ seed).sum(dtype=np.uint64)) for seed in SEEDS[0, :2, 0]]
                contents.append(f"{sums[0]:016x}{sums[1]:016x}")
                signatures.append(signature(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(contents, pa.string()),
                 pa.array(signatures, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "content", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, content string, signature array<long>")


def index_keys(signed: DataFrame) -> DataFrame:
    """``key, doc_id``: every chunk with each of its symbols left out in turn, hashed with its place."""
    masks = [(1 << 64) - 1 - (0xFFFF << 16 * symbol) for symbol in range(CHUNK_SYMBOLS)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    rest = F.array(*(F.xxhash64("chunk", F.lit(symbol), F.col("value").bitwiseAND(F.lit(mask)))
                     for symbol, mask in enumerate(masks)))
    return (signed.select("doc_id", F.posexplode("signature").alias("chunk", "value"))
            .select(F.explode(rest).alias("key"), "doc_id"))


def different_symbols(a: str, b: str) -> Column:
    """In how many of their symbols two signatures differ."""
    low = 0x7FFF7FFF7FFF
    differing = []
    for chunk in range(CHUNKS):
        bits = F.col(a)[chunk].bitwiseXOR(F.col(b)[chunk])
        # In the lower three lanes of 16 bits, adding 0x7FFF carries into the top
        # bit unless the rest of the lane is zero. The highest lane is compared by itself.
        carried = (bits.bitwiseAND(F.lit(low)) + F.lit(low)).bitwiseOR(bits)
        differing.append(F.bit_count(carried.bitwiseAND(F.lit(0x800080008000)))
                         + (F.shiftrightunsigned(bits, 48) != 0).cast("int"))
    return sum(differing[1:], differing[0])


def collect_sets(docs: DataFrame, ids: DataFrame, size: int, work: Workspace) -> DataFrame:
    """``id, shingles, parity`` of the documents whose ``doc_id`` is in ``ids``, stored."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingles.view(np.int64) for shingles in sets], longs),
                 pa.array([parity_map(shingles) for shingles in sets], longs)], names=["id", "shingles", "parity"])

    picked = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return work.save(docs.select("doc_id", "text").join(picked, "doc_id", "left_semi")
                     .mapInArrow(collect, "id long, shingles array<long>, parity array<long>"))


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets share at least ``percent`` of their union."""
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .where(100 * shared >= percent * union).select("a", "b"))


def count_common(sets: DataFrame) -> DataFrame:
    """``doc_id, n_common``: how many of a document's shingles any other document of ``sets`` has."""
    own = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
           .groupBy("id").agg(F.count("*").alias("n_own")))
    return (sets.select("id", F.size("shingles").alias("n")).join(own, "id", "left")
            .select(F.col("id").alias("doc_id"), (F.col("n") - F.coalesce("n_own", F.lit(0))).alias("n_common")))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: each document's group, named by its smallest id.

    Documents are linked if at least ``percent`` % of their distinct shingles of
    ``size`` words are common; groups are what links reach. Null, empty or blank
    text has no shingles and stays alone, a text shorter than a shingle is one.
    ``doc_id`` must be filled; rows that repeat it fall into one group.

    Copies are represented by one document. In every bucket of the index the
    documents are first compared with the bucket's most central one only, which
    joins groups of many near copies in linear time. Only where a bucket still
    holds several groups are documents compared across them.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    signed = work.save(sign_documents(docs, size))
    originals = work.save(signed.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("original")))
    single = work.save(signed.join(originals, F.col("doc_id") == F.col("original"), "left_semi")
                       .dropDuplicates(["doc_id"]))

    keys = index_keys(single)
    several = work.save(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    buckets = work.save(keys.join(several, "key"))
    pairs = work.save(similar_enough(compare_with_hubs(buckets, work), single, percent))
    ids = work.save(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    groups = connected_components(confirm_links(pairs, collect_sets(docs, ids, size, work), percent), work)
    more = compare_groups(docs, buckets, groups, single, size, percent, work)
    joined = connected_components(groups.select(F.col("component").alias("a"), F.col("id").alias("b")).union(more), work)

    found = (originals.join(joined, F.col("original") == F.col("id"), "left")
             .select("content", F.coalesce("component", "original").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "content").join(work.save(found), "content", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id"))


def compare_with_hubs(buckets: DataFrame, work: Workspace) -> DataFrame:
    """Pairs ``a, b`` (a < b) of every bucket's hub and its other documents.

    The hub is the document that meets the most others in all its buckets: among
    copies edited here and there, the one that they were made from.
    """
    met = work.save(buckets.groupBy("doc_id").agg(F.sum("n").alias("met")))
    hubs = work.save(buckets.join(met, "doc_id").groupBy("key")
                     .agg(F.max(F.struct("met", (-F.col("doc_id")).alias("less"))).alias("hub"))
                     .select("key", (-F.col("hub.less")).alias("hub")))
    return (buckets.join(hubs, "key").where("doc_id != hub")
            .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())


def likely(percent: int) -> Column:
    """Sets ``n_a`` and ``n_b`` of like size, with signatures near enough."""
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & (different_symbols("sign_a", "sign_b") <= MAX_DIFFERENT))


def similar_enough(pairs: DataFrame, single: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that may be linked, judged by set sizes and signatures."""
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                         F.col("signature").alias(f"sign_{side}")), side)
    return pairs.where(likely(percent)).select("a", "b")


def compare_groups(docs: DataFrame, buckets: DataFrame, groups: DataFrame, single: DataFrame,
                   size: int, percent: int, work: Workspace) -> DataFrame:
    """The links ``a, b`` between documents of different groups that share a bucket.

    Many edits of one text may meet in a bucket without being links. Two exact
    bounds tell them apart before any pair leaves the join: two documents share
    at most the shingles that each has in common with any other, and they differ
    in at least as many shingles as their parity maps do in bits.
    """
    named = work.save(single.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                      .select("doc_id", F.coalesce("component", "doc_id").alias("component"), "n_shingles"))
    members = work.save(buckets.select("key", "doc_id").join(named.select("doc_id", "component"), "doc_id"))
    members = work.save(members.join(mixed_buckets(members), "key"))
    sets = collect_sets(docs, work.save(members.select("doc_id").distinct()), size, work)
    maps = [f"map_{word}" for word in range(PARITY_WORDS)]
    bounds = work.save(count_common(sets).join(named.select("doc_id", "n_shingles"), "doc_id")
                       .where(100 * F.col("n_common") >= percent * F.col("n_shingles"))
                       .join(sets.select(F.col("id").alias("doc_id"),
                                         *(F.col("parity")[word].alias(name) for word, name in enumerate(maps))), "doc_id"))
    members = work.save(members.join(bounds.select("doc_id"), "doc_id"))
    members = members.join(mixed_buckets(members), "key").join(bounds, "doc_id")

    low, high = (members.select("key", *(F.col(name).alias(f"{name}_{side}") for name in members.columns if name != "key"))
                 for side in ("a", "b"))
    total = F.col("n_shingles_a") + F.col("n_shingles_b")
    differing = [F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))) for name in maps]
    pairs = work.save(low.join(high, (low.key == high.key) & (F.col("doc_id_a") < F.col("doc_id_b"))
                               & (F.col("component_a") != F.col("component_b"))
                               & ((100 + percent) * F.least("n_common_a", "n_common_b") >= percent * total)
                               & ((100 + percent) * sum(differing[1:], differing[0]) <= (100 - percent) * total))
                      .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())
    return confirm_links(work.save(similar_enough(pairs, single, percent)), sets, percent)


def mixed_buckets(members: DataFrame) -> DataFrame:
    """The ``key`` of every bucket with documents of several groups."""
    return (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").select("key"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies (3-word shingles, 85 %) and whether it is the one to keep."""
    docs = read_table(spark, data_dir, "documents")
    return (near_duplicate_groups(docs, size=3, percent=85)
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id. Columns stay as they are."""
    kept = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
