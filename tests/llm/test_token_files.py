"""Token files give back exactly the ids that went in."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import token_files as files


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2 ** 64 - 1) | st.integers(0, 300) | st.just(0), max_size=1300))
def test_coding_is_exact(ids):
    escaped = []
    ids = np.array(ids, np.uint64)
    words, first_words = files.pack(ids, escaped)
    assert len(first_words) == -(-len(ids) // files.BLOCK)
    if len(ids):
        back = files.unpack(words, first_words, np.array(escaped, np.uint64))
        assert (back[:len(ids)] == ids).all() and not back[len(ids):].any()


@pytest.mark.parametrize("at_once", [files.IDS_AT_ONCE, 700])
def test_file_is_read_from_any_place(tmp_dir, monkeypatch, at_once):
    monkeypatch.setattr(files, "IDS_AT_ONCE", at_once)
    generator = np.random.default_rng(2)
    documents = [(i * 3, generator.integers(0, 50_000, size).astype(np.uint64))
                 for i, size in enumerate([1, 0, 5, 4000, 511, 1, 512, 2000, 0])]
    documents[3][1][7] = 2 ** 63
    writer = files.TokenWriter(f"{tmp_dir}/a.tokens")
    for doc_id, ids in documents:
        writer.add(doc_id, ids)
    writer.close()
    stored = files.TokenFile(f"file:{tmp_dir}/a.tokens")
    assert [(i, ids.tolist()) for i, _, ids in stored] == [(i, ids.tolist()) for i, ids in documents]
    every = np.concatenate([ids for _, ids in documents])
    assert stored.ids == len(every)
    for start, stop in [(0, 1), (5, 5), (510, 515), (1024, 1536), (3999, 6001), (0, len(every))]:
        assert (stored.read(start, stop) == every[start:stop]).all()
    with open(f"{tmp_dir}/b.tokens", "wb") as cut:
        cut.write(open(f"{tmp_dir}/a.tokens", "rb").read()[:-8])
    with pytest.raises(ValueError, match="not a finished"):
        files.TokenFile(f"{tmp_dir}/b.tokens")


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], files.TOKENIZER_FILE), encoding="utf-8") as source:
        return files.PieceEncoder(source.read())


def test_pieces_encode_like_whole_texts(encoder):
    # Made-up texts of characters that split patterns treat in different ways.
    parts = [*"abé'!.1²中Я×_\n\t\r\x0b\x1c\x85\xa0\u3000\u0301", " ", " ", "\n", "'", "ll", "s", "The", "<|endoftext|>"]
    chosen = random.Random(5)
    texts = [None, "", *("".join(chosen.choices(parts, k=chosen.randrange(15))) for _ in range(20_000))]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == encoder.ids_of(text or "").tolist(), text
    assert [len(ids) for ids in encoder.encode(pa.array([None, ""], pa.string()))] == [0, 0]


def test_words_are_encoded_once_whatever_signs_follow(encoder, monkeypatch):
    seen, ids_of = [], encoder.ids_of
    monkeypatch.setattr(encoder, "ids_of", lambda text: seen.append(text) or ids_of(text))
    list(encoder.encode(pa.array([f"a word{sign} a word{sign}\nword" for sign in (".", ",", "!", "?", ";", " 1", "'s")])))
    assert "".join(seen).count("word") == 2


def test_documents_come_back_in_order(spark, tmp_dir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], files.TOKENIZER_FILE)
    words = ["data", "naïve", "東京", "😀", "\n\n", "  ", "<|endoftext|>", "2026", "\u0000"]
    chosen = random.Random(4)
    # Made-up texts: null, empty, one very long, and repeated rows.
    rows = [(i * 7 % 101, " ".join(chosen.choices(words, k=chosen.randrange(40))), "x") for i in range(101)]
    rows += [(200, None, "x"), (201, "", None), (150, "token " * 200_000, "x"), rows[5], (rows[6][0], "other", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(6)
    written = files.write_token_files(docs, path, tmp_dir)
    found = files.read_token_files(written).orderBy("start").collect()
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    at = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda row: (row[0], row[1] or "")), strict=True):
        ids = model.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, at, len(ids), ids)
        at += len(ids)


def test_no_documents_no_files(spark, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], files.TOKENIZER_FILE)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert files.read_token_files(files.write_token_files(docs, path, tmp_dir)).count() == 0
    assert not os.listdir(tmp_dir)
