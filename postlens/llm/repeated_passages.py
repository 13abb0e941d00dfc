"""Remove passages that already occur earlier in the collection.

A passage is a window of WINDOW consecutive words. Counting every window of a
large collection exactly would mean shuffling all of them, so a count-min sketch
goes first. Each window is represented in it by its anchor, the run of
ANCHOR words with the smallest hash in it: equal windows have equal anchors, and
neighbouring windows mostly share one, so a document adds few counts. The
sketches of all partitions are merged; a window whose anchor counts only once
occurs only once. The rest, which may include some unrepeated windows but misses
no repeated one, are grouped exactly to find where each starts first; all its
other places go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.textbytes import hash_spans, mix, row_blocks, words
from postlens.sources.tables import read_table

WINDOW = 20
ANCHOR = 10
# The sketch has 2**(SKETCH_BITS + 16) counters in blocks of 2**16. Merged, it is one
# bit per counter, whether it reached two: 32 MB for any input. Beyond some
# billions of words more windows pass it needlessly; the result stays the same.
SKETCH_BITS = 12
# Counters that a task gathers before it hands on a partial sketch.
SKETCH_BUFFER = 1 << 21
BATCH_WINDOWS = 50_000
WINDOW_PLACES = mix(np.arange(1, 2 * WINDOW + 1, dtype=np.uint64)).reshape(2, WINDOW) | np.uint64(1)


def runs_of_words(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash of every run of ``len(places)`` consecutive words."""
    total = np.zeros(max(0, len(hashes) - len(places) + 1), np.uint64)
    for at, place in enumerate(places):
        total += hashes[at:at + len(total)] * place
    return mix(total)


def anchors(hashes: np.ndarray) -> np.ndarray:
    """For every window, where in ``hashes`` its anchor starts (the first of equal ones)."""
    order = runs_of_words(hashes, WINDOW_PLACES[0, :ANCHOR])
    order = (order & ~np.uint64((1 << 32) - 1)) | np.arange(len(order), dtype=np.uint64)
    reach, span = 1, WINDOW - ANCHOR + 1
    while reach < span:
        step = min(reach, span - reach)
        order = np.minimum(order[:len(order) - step], order[step:])
        reach += step
    return (order & np.uint64((1 << 32) - 1)).astype(np.int64)


def word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's words as hashes, in order."""
    for _, _, data, offsets in row_blocks(column):
        starts, ends, first = words(data, offsets)
        hashes = hash_spans(data, starts, ends)
        yield from (hashes[a:b] for a, b in zip(first[:-1], first[1:]))


def counters(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sketch counters of the anchors at ``starts``."""
    return runs_of_words(hashes, WINDOW_PLACES[1, :ANCHOR])[starts] >> np.uint64(48 - SKETCH_BITS)


def partial_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From texts to ``block, counters``: the low 16 bits of each counter to raise, once per anchor."""
    def flush(found: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.sort(np.concatenate(found or [np.zeros(0, np.uint64)]))
        blocks, first = np.unique(cells >> np.uint64(16), return_index=True)
        parts = np.split((cells & np.uint64(0xFFFF)).astype("<u2"), first[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks.astype(np.int32)), pa.array([part.tobytes() for part in parts[:len(blocks)]], pa.binary())],
            names=["block", "counters"])

    found, size = [], 0
    for batch in batches:
        for hashes in word_hashes(batch.column(0)):
            if len(hashes) < WINDOW:
                continue
            found.append(counters(hashes, np.unique(anchors(hashes))))
            size += len(found[-1])
            if size > SKETCH_BUFFER:
                yield flush(found)
                found, size = [], 0
    yield flush(found)


def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From partial sketches sorted by block to ``block, repeated``: a bit per counter that reached two."""
    def finish(block: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([np.packbits(counts >= 2).tobytes()], pa.binary())],
            names=["block", "repeated"])

    current, counts = None, np.zeros(1 << 16, np.int64)
    for batch in batches:
        for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if block != current:
                if current is not None:
                    yield finish(current, counts)
                current, counts = block, np.zeros(1 << 16, np.int64)
            counts += np.bincount(np.frombuffer(cells.as_buffer(), "<u2"), minlength=1 << 16)
    if current is not None:
        yield finish(current, counts)


def sketch_windows(docs: DataFrame) -> np.ndarray:
    """The merged sketch: for every counter a bit, set if it reached two."""
    blocks = (docs.select("text").mapInArrow(partial_sketches, "block int, counters binary")
              .repartition(F.col("block")).sortWithinPartitions("block")
              .mapInArrow(merge_sketches, "block int, repeated binary"))
    bits = np.zeros((1 << SKETCH_BITS, 1 << 13), np.uint8)
    for row in blocks.toLocalIterator():
        bits[row.block] = np.frombuffer(row.repeated, np.uint8)
    return bits.ravel()


def maybe_repeated(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """The starts of a text's windows that the sketch cannot rule out."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64)
    at = counters(hashes, anchors(hashes))
    return np.flatnonzero(sketch[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1)


def first_starts(docs: DataFrame, sketch: Broadcast) -> DataFrame:
    """``doc_id, firsts``: where windows start that the sketch cannot rule out and that start nowhere earlier."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, found, size = ["doc_id", "start", "window", "check"], [], 0
        for batch in batches:
            for doc_id, hashes in zip(batch.column(0).to_pylist(), word_hashes(batch.column(1))):
                starts = maybe_repeated(hashes, sketch.value)
                if len(starts):
                    first, second = (runs_of_words(hashes, places)[starts].view(np.int64) for places in WINDOW_PLACES)
                    found.append((np.full(len(starts), doc_id), starts.astype(np.int32), first, (second >> 32).astype(np.int32)))
                    size += len(starts)
                if size >= BATCH_WINDOWS:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=names)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=names)

    # Two hashes, 96 bits together, stand for a window's words.
    windows = docs.select("doc_id", "text").mapInArrow(find, "doc_id long, start int, window long, check int")
    return (windows.groupBy("window", "check").agg(F.min(F.struct("doc_id", "start")).alias("first"))
            .groupBy("first.doc_id").agg(F.collect_list("first.start").alias("firsts")))


def cut_repeats(texts: pa.Array, firsts: pa.Array, sketch: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """How many words each text has, and those that no repeated window covers."""
    for text, first, hashes in zip(texts, firsts, word_hashes(texts)):
        every = (text.as_py() or "").encode().split()
        starts = maybe_repeated(hashes, sketch)
        if first.is_valid:
            starts = np.setdiff1d(starts, first.values.to_numpy(), assume_unique=True)
        edges = np.zeros(len(every) + 1, np.int64)
        edges[starts] += 1
        edges[starts + WINDOW] -= 1
        covered = np.cumsum(edges[:-1]) > 0
        yield len(every), [every[at] for at in np.flatnonzero(~covered)] if len(starts) else every


def with_firsts(docs: DataFrame, column: str | Column) -> tuple[DataFrame, Broadcast]:
    """The documents' ``doc_id``, ``column`` and ``firsts``, and the sketch that these belong to."""
    sketch = docs.sparkSession.sparkContext.broadcast(sketch_windows(docs))
    return docs.select("doc_id", column).join(first_starts(docs, sketch), "doc_id", "left"), sketch


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without words that a passage from an earlier one (or from earlier in the text) covers.

    Earlier means a smaller ``doc_id``; all windows are judged on the input. A
    text that loses words becomes its kept words joined by single spaces, with
    ``n_chars`` to match if there is such a column; other texts stay as they are.
    Documents that lose all their words go. Null, empty and short texts stay.
    ``doc_id`` must be filled and unique.
    """
    found, sketch = with_firsts(docs, F.struct("*").alias("doc"))

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, firsts: pd.Series) -> pd.Series:
        cut = cut_repeats(pa.array(texts, pa.string()), pa.array(firsts, pa.list_(pa.int32())), sketch.value)
        return pd.Series([None if len(kept) == n else b" ".join(kept).decode() for n, kept in cut], dtype=object)

    # The cut text passes through a generator, so that it is made once for all its uses.
    cut = found.select("doc", F.explode(F.array(shortened("doc.text", "firsts"))).alias("cut")).where("cut is null or cut != ''")
    doc = F.col("doc").withField("text", F.coalesce("cut", "doc.text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.when(F.col("cut").isNull(), F.col("doc.n_chars"))
                            .otherwise(F.length("cut").cast(docs.schema["n_chars"].dataType)))
    return cut.select(doc.alias("doc")).select("doc.*")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeated passages cover, and a digest of the rest."""
    found, sketch = with_firsts(read_table(spark, data_dir, "documents"), "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n_words, n_words - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest())
                    for n_words, kept in cut_repeats(batch.column(1), batch.column(2), sketch.value)]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return found.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
