"""Token ids in binary files, packed by word-aligned Simple-8b coding.

A file holds 64-bit little-endian words. The top four bits of a word are its
selector: it says how many ids the other 60 bits hold, from 60 ids of one bit
to one id of 60 bits. An id of more than 60 bits is an escape: its word holds a
place in the file's list of such ids. Every block of BLOCK ids starts a new
word, and the file lists where, so any part can be decoded by itself and all
its blocks at once.

    words | escaped ids | first word of each block | document ids | document lengths | five counts | mark
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from postlens.llm.storage import Workspace
from postlens.llm.textbytes import row_blocks
from postlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
# Ids per word by selector; the first one is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BLOCK = 512
# About so many ids are packed, or read back, at once.
IDS_AT_ONCE = 1 << 20
# A file holds about so many bytes of text; a small collection still gives every core a file, but none under the lower size.
FILE_TEXT, LEAST_FILE_TEXT = 64 << 20, 4 << 20
MARK = 0x3830_4B4F_5442_3853


# --------------------------------------------------------------------------- coding

def pack(ids: np.ndarray, escaped: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``ids`` (unsigned 64-bit) and each block's first word; too large ids are added to ``escaped``.

    Every word takes as many ids as fit. All blocks are packed side by side, one word of each per step.
    """
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[:len(ids)] = ids
    large = np.flatnonzero(padded >> np.uint64(60))
    # The narrowest selector for each id alone, then for ever more ids from each place on. Zeros follow every block.
    need = np.zeros((blocks, BLOCK + COUNTS.max()), np.int8)
    need[:, :BLOCK] = np.searchsorted(1 << WIDTHS[1:].astype(np.uint64), padded, "right").reshape(blocks, BLOCK) + 1
    selector = np.zeros((blocks, BLOCK), np.int8)
    reach = 1
    for choice in range(len(COUNTS) - 1, 0, -1):
        more = COUNTS[choice] - reach
        need = np.maximum(need[:, :need.shape[1] - more], need[:, more:])
        reach = COUNTS[choice]
        selector[need[:, :BLOCK] <= choice] = choice
    selector = selector.ravel()
    starts = np.zeros(len(padded), bool)
    place = np.arange(blocks) * BLOCK
    end = np.minimum(place + BLOCK, len(ids))
    while len(place):
        starts[place] = True
        place = place + COUNTS[selector[place]]
        place, end = place[place < end], end[place < end]
    starts = np.flatnonzero(starts)
    selector = selector[starts].astype(np.uint64)
    padded[large] = len(escaped) + np.arange(len(large), dtype=np.uint64)
    escaped += ids[large].tolist()
    words = selector << np.uint64(60)
    for choice, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(selector == choice)
        for slot in range(count if len(own) else 0):
            inside = own[starts[own] % BLOCK + slot < BLOCK]
            words[inside] |= padded[starts[inside] + slot] << np.uint64(slot * width)
    return words, np.searchsorted(starts, np.arange(blocks) * BLOCK)


def unpack(words: np.ndarray, first_words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of whole blocks, given the place in ``words`` where each starts; the last block may be padded with zeros."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    block = np.searchsorted(first_words, np.arange(len(words)), "right") - 1
    at = before - before[first_words][block]
    ids = np.zeros(len(first_words) * BLOCK, np.uint64)
    for choice, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(selector == choice)
        for slot in range(count if len(own) else 0):
            inside = own[at[own] + slot < BLOCK]
            values = (words[inside] >> np.uint64(slot * width)) & np.uint64((1 << int(width)) - 1)
            ids[block[inside] * BLOCK + at[inside] + slot] = values if choice else escaped[values.astype(np.int64)]
    return ids


# --------------------------------------------------------------------------- files

def open_store(path: str):
    """The file system and path that ``path`` names: a local folder or any store that pyarrow reaches."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


class TokenWriter:
    """Writes one file; memory holds about IDS_AT_ONCE ids and one entry per document."""

    def __init__(self, path: str):
        store, place = open_store(path)
        self.out = store.open_output_stream(place)
        self.waiting: list[np.ndarray] = []
        self.held = self.ids = self.words = 0
        self.escaped: list[int] = []
        self.first_words: list[np.ndarray] = []
        self.documents: list[int] = []
        self.lengths: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids.astype(np.uint64))
        self.held += len(ids)
        if self.held >= IDS_AT_ONCE:
            self.flush(self.held // BLOCK * BLOCK)

    def flush(self, count: int) -> None:
        waiting = np.concatenate([*self.waiting, np.zeros(0, np.uint64)])
        words, first_words = pack(waiting[:count], self.escaped)
        self.out.write(words.astype("<u8").tobytes())
        self.first_words.append(first_words + self.words)
        self.words += len(words)
        self.ids += count
        self.waiting, self.held = [waiting[count:]], len(waiting) - count

    def close(self) -> None:
        self.flush(self.held)
        lists = [self.escaped, np.concatenate(self.first_words), self.documents, self.lengths]
        for values, kind in zip(lists, ("<u8", "<u8", "<i8", "<u8")):
            self.out.write(np.array(values, kind).tobytes())
        counts = [self.ids, self.words, *map(len, lists[:3]), MARK]
        self.out.write(np.array(counts, "<u8").tobytes())
        self.out.close()


class TokenFile:
    """Reads one file from any id on."""

    def __init__(self, path: str):
        store, place = open_store(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        self.ids, self.words, escaped, blocks, documents, mark = (int(x) for x in self.numbers(size - 48, 6, "<u8"))
        if mark != MARK:
            raise ValueError(f"{path} is not a finished token file")
        at = self.words * 8
        self.escaped = self.numbers(at, escaped, "<u8")
        self.first_words = self.numbers(at + 8 * escaped, blocks, "<u8").astype(np.int64)
        self.documents = self.numbers(at + 8 * (escaped + blocks), documents, "<i8")
        self.lengths = self.numbers(at + 8 * (escaped + blocks + documents), documents, "<u8").astype(np.int64)

    def numbers(self, at: int, count: int, kind: str) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * count, at), kind)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from number ``start`` of the file up to ``stop``; only their blocks are read."""
        if stop <= start:
            return np.zeros(0, np.uint64)
        first, last = start // BLOCK, -(-stop // BLOCK)
        edges = np.append(self.first_words, self.words)
        words = self.numbers(int(edges[first]) * 8, int(edges[last] - edges[first]), "<u8")
        return unpack(words, edges[first:last] - edges[first], self.escaped)[start - first * BLOCK:stop - first * BLOCK]

    def __iter__(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """``doc_id``, the number of ids before it in the file, and its ids."""
        ends = np.cumsum(self.lengths)
        at = 0
        while at < len(ends):
            start = int(ends[at] - self.lengths[at])
            upto = max(at + 1, int(np.searchsorted(ends, start + IDS_AT_ONCE, "right")))
            ids = self.read(start, int(ends[upto - 1]))
            for number in range(at, upto):
                before = int(ends[number] - self.lengths[number])
                yield int(self.documents[number]), before, ids[before - start:int(ends[number]) - start]
            at = upto


# --------------------------------------------------------------------------- jobs

# Kinds of bytes by which a text is cut; the rest, 0, is never cut from its neighbours.
LETTER, DIGIT, SIGN, APOSTROPHE, BREAK, BLANK = range(1, 7)
KINDS = np.zeros(256, np.uint8)
KINDS[0x21:0x7F] = SIGN
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KINDS[0x30:0x3A] = DIGIT
KINDS[0x27] = APOSTROPHE
KINDS[[0x09, 0x0A, 0x0D]] = BREAK
KINDS[0x20] = BLANK
# First bytes of two-byte Latin and Cyrillic letters, and of characters that are no white space.
LETTER_LEADS = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])
VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)])
# Whether a piece may end between two kinds: a run of letters, digits or signs is over. An apostrophe may belong to the letters after it.
ENDS = np.zeros((7, 7), bool)
ENDS[LETTER, [DIGIT, SIGN, APOSTROPHE, BREAK, BLANK]] = True
ENDS[DIGIT, [LETTER, SIGN, APOSTROPHE, BREAK, BLANK]] = True
ENDS[SIGN, [LETTER, DIGIT, BREAK, BLANK]] = True
ENDS[APOSTROPHE, [BREAK, BLANK]] = True


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 rows of ``data``, so that a byte-level tokenizer never joins two of them.

    It splits off runs of letters, digits and signs, each with one space before it. Of
    white space before a visible character, the last one is apart from the others.
    """
    kinds = KINDS[data]
    lead = np.flatnonzero(LETTER_LEADS[data])
    lead = lead[(data[lead] != 0xC3) | ~np.isin(data[lead + 1], [0x97, 0xB7])]  # the signs for times and divided by
    kinds[lead] = kinds[lead + 1] = LETTER
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = ENDS.ravel()[kinds[:-1] * np.uint8(7) + kinds[1:]]
    last = np.zeros(len(data), bool)
    last[:-1] = (kinds[:-1] >= BREAK) & VISIBLE[data[1:]]
    last[offsets[1:][offsets[1:] > 0] - 1] = False
    start[:-1] |= last
    start[1:] |= last & (kinds == BREAK)
    start[offsets] = True
    return np.flatnonzero(start[:-1])


class PieceEncoder:
    """Encodes texts; pieces that occur often are encoded once per block of rows.

    Texts are cut where a byte-level tokenizer with the usual split pattern cuts
    them. Any other tokenizer gets whole texts. Strings of special tokens in a
    text are ordinary text.
    """

    BLOCK_BYTES = 32 << 20
    # Different pieces that the tokenizer gets at once.
    PIECES = 20_000
    # Pieces that line breaks around them would not change: no white space at the end or, but for one space, at the start.
    APART = r"(?s)^ ?V(.*V)?$".replace("V", r"[^\s\p{Z}\x{85}\x0b\x1c-\x1f]")

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer)
        self.model.encode_special_tokens = True
        rules = json.loads(tokenizer)
        splits = rules["pre_tokenizer"] or {}
        self.cuts = (rules["normalizer"] is None and splits.get("type") == "ByteLevel" and splits.get("use_regex", True)
                     and not splits["add_prefix_space"] and all(token["special"] for token in rules["added_tokens"]))
        # Bytes by id: a byte-level token has one character for each.
        vocabulary = self.model.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null reads as empty."""
        if not self.cuts:
            yield from (self.ids_of(text.as_py() or "") for text in texts)
            return
        for _, _, data, offsets in row_blocks(texts, self.BLOCK_BYTES):
            starts = cut_pieces(data, offsets)
            edges = np.append(starts, len(data))
            pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
            ids, first, count = self.encode_pieces(pieces.dictionary)
            codes = pieces.indices.to_numpy()
            rows = np.searchsorted(starts, offsets)
            for start, end in zip(rows, rows[1:]):
                own = codes[start:end]
                counts = count[own]
                ends = np.cumsum(counts)
                yield ids[np.repeat(first[own] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of different pieces in one array, and where each one's start and how many they are.

        The tokenizer gets many pieces as one text, with a line break before each.
        """
        apart = pc.match_substring_regex(pieces, self.APART).to_numpy(zero_copy_only=False)
        first, count = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        found, held = [np.zeros(0, np.uint32)], 0
        plain = np.flatnonzero(apart)
        for at in range(0, len(plain), self.PIECES):
            some = plain[at:at + self.PIECES]
            chosen = pieces.take(pa.array(some))
            ids = self.ids_of("\n" + "\n".join(chosen.to_pylist()))
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(pc.binary_length(chosen).to_numpy() + 1)) + 1
            begins = np.append(0, ends[:-1]) + 1
            first[some], count[some] = held + begins, ends - begins
            found.append(ids)
            held += len(ids)
        for at in np.flatnonzero(~apart):
            ids = self.ids_of(pieces[at].as_py())
            first[at], count[at] = held, len(ids)
            found.append(ids)
            held += len(ids)
        return np.concatenate(found), first, count

    def ids_of(self, text: str) -> np.ndarray:
        return np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text and write the ids to files under ``folder``, in ascending order of ``doc_id``.

    Returns one row per file: ``file, first_doc, documents, ids, start``, where
    ``start`` counts the ids in all files before it. Each document ends with
    ``end_id``; a null or empty text has that id only. Repeated rows are all
    written. Each task writes one file of its own range of documents, under a
    name of its own attempt; a file that a lost attempt left is in no row.
    ``folder`` must be reachable from all executors.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer = docs.sparkSession.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
        writer, encoder = None, PieceEncoder(tokenizer.value)
        for batch in batches:
            if len(batch):
                writer = writer or TokenWriter(path)
                for doc_id, ids in zip(batch.column(0), encoder.encode(batch.column(1))):
                    writer.add(doc_id.as_py(), np.append(ids, np.uint64(end_id)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "first_doc": [writer.documents[0]],
                                              "documents": [len(writer.documents)], "ids": [writer.ids]})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    count = 1 + max(size // FILE_TEXT, min(cores - 1, size // LEAST_FILE_TEXT))
    files = (docs.select("doc_id", "text").repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(write, "file string, first_doc long, documents long, ids long"))
    # The rows are stored, since computing them again would write again. There is one per file.
    files = Workspace(docs.sparkSession, "token-files").save(files)
    before = F.sum("ids").over(W.orderBy("first_doc").rowsBetween(W.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def map_token_files(files: DataFrame, summary: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """``doc_id, start, n_tokens, summary`` of every document in ``files``; ``summary``, of type ``kind``, is made from its ids.

    ``start`` counts the ids of all documents before it.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["file"], batch["start"]):
                rows = []
                for doc_id, before, ids in TokenFile(path):
                    rows.append((doc_id, start + before, len(ids), summary(ids)))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "summary"])
                        rows = []
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "summary"])

    count = max(1, files.count())
    return files.select("file", "start").repartition(count).mapInPandas(read, f"doc_id long, start long, n_tokens long, summary {kind}")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``files``."""
    return map_token_files(files, lambda ids: ids.astype(np.int64), "array<long>").withColumnRenamed("summary", "ids")


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents to token files and read back each one's place, length and checksum.

    The checksum is the CRC-32 of the ids as unsigned little-endian 32-bit numbers.
    The tokenizer defaults to TOKENIZER_FILE in the folder ``TOKENIZER_DIR``.
    """
    files = write_token_files(read_table(spark, data_dir, "documents"),
                              tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
                              Workspace(spark, "tokens").path)
    return (map_token_files(files, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long")
            .withColumnRenamed("summary", "ids_crc32"))
