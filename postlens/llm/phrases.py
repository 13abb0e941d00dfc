"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the longest one seen
before plus one byte. Texts that would compress well together share phrases. The
fingerprint keeps the smallest hashes of the phrase set, and the likeness of two
fingerprints estimates how much of their phrase sets is common.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.textbytes import hash_spans

# A fingerprint has up to this many hashes of 8 hexadecimal digits, ascending.
HASHES = 128
DIGITS = 8


class PhraseParser:
    """Parses texts one after another; a start shared with the text before is not parsed again.

    The phrases within that start are the same, so sorted texts cost least.
    """

    def __init__(self):
        self.data = b""
        # Phrases are nodes of a tree; a node and the next byte lead to a longer phrase. Each phrase adds one entry.
        self.longer: dict[int, int] = {}
        self.ends: list[int] = []

    def phrase_ends(self, data: bytes) -> list[int]:
        """Where the phrases of ``data`` end; a last one that was seen before is left out."""
        longer, ends = self.longer, self.ends
        kept = bisect_right(ends, common_start(self.data, data))
        if 4 * kept > len(ends):
            for _ in range(len(ends) - kept):
                longer.popitem()
        else:  # starting anew is faster
            longer.clear()
            kept = 0
        del ends[kept:]
        self.data = data
        start = ends[-1] if ends else 0
        follow = longer.get
        node, fresh = 0, 256 * (kept + 1)
        for end, byte in enumerate(memoryview(data)[start:], start + 1):
            step = follow(node + byte)
            if step is None:
                longer[node + byte] = fresh
                fresh += 256
                ends.append(end)
                node = 0
            else:
                node = step
        return ends

    def fingerprint(self, data: bytes) -> str:
        ends = np.array(self.phrase_ends(data), np.int64)
        starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])[:len(ends)]
        hashes = np.sort(hash_spans(np.frombuffer(data, np.uint8), starts, ends) >> np.uint64(64 - 4 * DIGITS))
        return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0][:HASHES].astype(">u4").tobytes().hex()


def phrase_ends(data: bytes) -> list[int]:
    """Where the phrases of one text end."""
    return PhraseParser().phrase_ends(data)


def common_start(a: bytes, b: bytes) -> int:
    """How many bytes are the same at the start of both."""
    length = min(len(a), len(b))
    other = np.flatnonzero(np.frombuffer(a, np.uint8, length) != np.frombuffer(b, np.uint8, length))
    return int(other[0]) if len(other) else length


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null and empty text have the empty one."""
    return PhraseParser().fingerprint((text or "").encode())


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps each text column to the new name.

    Equal texts have equal fingerprints and are parsed once per batch of rows,
    and so is what an edited text has in common with its original up to the
    first change. Other columns stay as they are.
    """
    texts = list(columns)
    others = [name for name in docs.columns if name not in columns]
    fields = [docs.schema[name] for name in others]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [batch.column(at).cast(pa.binary()).fill_null(b"").to_pylist() for at in range(len(others), batch.num_columns)]
            parser = PhraseParser()
            known = {text: parser.fingerprint(text) for text in sorted(set().union(*texts))}
            made = [pa.array([known[text] for text in column], pa.string()) for column in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], *made],
                                             names=[*others, *columns.values()])

    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in fields),
                        *(f"`{name}` string" for name in columns.values())])
    return docs.select(*others, *texts).mapInArrow(parse, schema)


def likeness(a: str, b: str) -> Column:
    """The estimated common share of two fingerprints' phrase sets, 0 to 1.

    Of the smallest hashes in both together, it is the share that both have:
    exact for texts of up to HASHES phrases. Two empty texts are alike (1).
    """
    def hashes(name: str) -> Column:
        return F.filter(F.regexp_extract_all(F.col(name), F.lit(f"([0-9a-f]{{{DIGITS}}})")), lambda h: h != "")

    least = F.slice(F.array_sort(F.array_union(hashes(a), hashes(b))), 1, HASHES)
    common = F.size(F.array_intersect(F.array_intersect(least, hashes(a)), hashes(b)))
    return F.coalesce(F.try_divide(common, F.size(least)), F.lit(1.0))


def compare_edits(texts: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited form and another text, and compare the first with both.

    Takes ``text, edited, other`` beside any columns; returns those with
    ``fingerprint, edited_fingerprint, near_edited, near_other``.
    """
    found = add_fingerprints(texts, {"text": "fingerprint", "edited": "edited_fingerprint", "other": "other_fingerprint"})
    return (found.withColumns({"near_edited": likeness("fingerprint", "edited_fingerprint"),
                               "near_other": likeness("fingerprint", "other_fingerprint")})
            .drop("other_fingerprint"))
