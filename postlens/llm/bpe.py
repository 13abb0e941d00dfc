"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file (base64 token and rank per line) becomes a sentencepiece BPE model:
every byte is one printable character, every token one piece, and a piece's
score is its negative rank, so the best-scored merge is the lowest-ranked one.
Text is normalised by nothing; it is split into pre-tokens first, each encoded
separately, and decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-token pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte n is written as the character with code FIRST_CHAR + n: letters only,
# none of which sentencepiece treats as white space.
FIRST_CHAR = 0x4E00
CACHED_PRETOKENS = 200_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError(f"ranks in {path} do not count up from 0")
    return tokens


def byte_chars(token: bytes) -> str:
    return "".join(chr(FIRST_CHAR + byte) for byte in token)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=byte_chars(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    trainer = model.trainer_spec
    trainer.model_type = proto.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


def make_encoder(tokens: list[bytes], model: bytes) -> Callable[[str], list[int]]:
    """A function from text to token ids that remembers recent pre-tokens."""
    import regex
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_proto=model).encode
    find = regex.compile(SPLIT_PATTERN).findall
    chars = {byte: FIRST_CHAR + byte for byte in range(256)}
    whole = {token: (rank,) for rank, token in enumerate(tokens)}
    known: dict[str, tuple[int, ...]] = {}

    def ids(text: str) -> list[int]:
        pretokens = find(text)
        new = [p for p in set(pretokens) if p not in known]
        if new:
            if len(known) > CACHED_PRETOKENS:
                known.clear()
                new = list(set(pretokens))
            raw = [p.encode() for p in new]
            parts = [b for b in raw if b not in whole]
            split = dict(zip(parts, encode([b.decode("latin-1").translate(chars) for b in parts], num_threads=1)))
            known.update((p, whole.get(b) or tuple(split[b])) for p, b in zip(new, raw))
        return list(chain.from_iterable(map(known.__getitem__, pretokens)))

    return ids


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text (null reads as empty: no ids).

    Rows are independent: repeated rows give equal ids. Other columns stay as
    they are; an existing ``ids`` column is replaced. The rank file is read once
    here and travels with the job, so executors do not need it.
    """
    tokens = read_ranks(rank_file)
    model = sentencepiece_model(tokens)
    state = docs.sparkSession.sparkContext.broadcast((tokens, model))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = make_encoder(*state.value)
        for batch in batches:
            yield batch.fillna("").map(encoder)

    return docs.withColumn("ids", encode(F.col(text)))


def decode_ids(ids: list[int], tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of each document.

    ``ids_sha256`` is over the decimal ids joined by commas. Null text counts as
    empty. The rank file defaults to the multilingual one in ``TOKENIZER_DIR``.
    """
    tokens = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    state = spark.sparkContext.broadcast((tokens, sentencepiece_model(tokens)))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, model = state.value
        encoder = make_encoder(tokens, model)
        names = [str(rank) for rank in range(len(tokens))]
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = encoder(text.as_py() or "")
                rows.append((len(ids), sha(",".join(map(names.__getitem__, ids)).encode()),
                             sha(decode_ids(ids, tokens))))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, data_dir, "documents").select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
