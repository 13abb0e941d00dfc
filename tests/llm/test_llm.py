"""The corpus operators against plain Python on small, odd tables."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm import bpe, chat, language, mixing, near_duplicates, nearest, phrases, quality, repeated_passages, urls
from postlens.llm.storage import Workspace
from tests.conftest import data_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"
BASE = " ".join(f"word{i}" for i in range(120))


# All texts are made up for these tests.
def odd_documents(spark):
    edited = BASE.replace("word60 ", "other ")
    texts = [BASE, BASE, edited, f"Intro of its own. {BASE}", None, "", " \t ", "one", "ONE", "two words", "two words",
             "12 34 !!", "ünï çödé " * 30, "a " * 3000, f"{BASE} {BASE}", "x" * 70_000 + " end"]
    rows = [(i * 3, text, None if i % 5 == 4 else ("en", "fr")[i % 2], None if i % 4 == 3 else f"s{i % 3}",
             None if text is None else len(text), "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS), {row[0]: row[1] for row in rows}


def write_table(docs, folder, name):
    docs.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def odd_dir(spark, tmp_dir):
    docs, texts = odd_documents(spark)
    return write_table(docs, tmp_dir, "documents"), texts


@pytest.fixture
def empty_dir(spark, tmp_dir):
    write_table(spark.createDataFrame([], DOCS), tmp_dir, "documents")
    write_table(spark.createDataFrame([], "doc_id long, quality int, toxic int"), tmp_dir, "labels")
    write_table(spark.createDataFrame([], "page_id long, url string"), tmp_dir, "pages")
    write_table(spark.createDataFrame([], "vec_id long, embedding array<float>"), tmp_dir, "embeddings")
    write_table(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), tmp_dir, "conversations")
    return tmp_dir


@pytest.mark.parametrize("report", [
    bpe.token_digests, language.predict_languages, quality.quality_report, repeated_passages.repeated_passage_report,
    mixing.mix_report, chat.dialogues_from_every_side, urls.url_verdicts, near_duplicates.near_duplicate_report,
    nearest.neighbours_of_sample, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty_dir, report):
    assert report(spark, empty_dir).count() == 0


def test_tokens_equal_the_reference_tokenizer(spark, odd_dir):
    import tiktoken
    folder, texts = odd_dir
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in bpe.token_digests(spark, folder).collect():
        text = texts[row.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(",".join(map(str, ids)).encode()))
        assert row.decoded_sha256 == digest(text.encode())


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_all_pairs(texts, size=3, percent=85):
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    links = [(a, b) for a in texts for b in texts
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = {doc_id: doc_id for doc_id in texts}
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicate_groups_equal_all_pairs(spark, odd_dir):
    folder, texts = odd_dir
    found = near_duplicates.near_duplicate_report(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_by_all_pairs(texts)


def test_edits_near_and_far_from_one_text_are_grouped_as_by_all_pairs(spark, tmp_dir):
    rng, texts = np.random.default_rng(5), {}
    for doc_id in range(160):
        # Every third text edits the one before it, so that edits far from the base have links of their own.
        words = (texts[doc_id - 1] if doc_id % 3 == 2 else BASE).split()
        for place in rng.choice(len(words), rng.integers(0, 3 if doc_id % 3 == 2 else 14), replace=False):
            words[place] = f"word{rng.integers(200)}"
        texts[doc_id] = " ".join(words)
    write_table(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), tmp_dir, "documents")
    found = near_duplicates.near_duplicate_report(spark, tmp_dir).collect()
    expected = groups_by_all_pairs(texts)
    assert len({component for _, component, _ in expected.values()}) > 10
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected


def test_repeated_passages_equal_a_plain_scan(spark, odd_dir):
    folder, texts = odd_dir
    seen, want = set(), {}
    for doc_id, text in texts.items():
        words = (text or "").encode().split()
        covered = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            covered.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        kept = b" ".join(word for i, word in enumerate(words) if i not in covered)
        want[doc_id] = (len(words), len(covered), hashlib.sha256(kept).hexdigest())
    found = repeated_passages.repeated_passage_report(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want


def test_extra_columns_may_have_any_name(spark, odd_dir):
    folder, _ = odd_dir
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plain = repeated_passages.remove_repeated_passages(docs).select("doc_id", "text", "n_chars").collect()
    named = docs.withColumns({"firsts": F.lit("a"), "cut": F.lit("b"), "doc": F.lit("c")})
    found = repeated_passages.remove_repeated_passages(named)
    assert found.columns == named.columns and {tuple(row)[-3:] for row in found.collect()} == {("a", "b", "c")}
    assert sorted(plain) == sorted(found.select("doc_id", "text", "n_chars").collect())


def plain_targets(sizes):
    """Shares of 1, 2, 3, repeating, of all words; what a source cannot use goes to the others."""
    order = sorted(sizes, key=lambda source: (source is None, source))
    weight = {source: i % 3 + 1 for i, source in enumerate(order)}
    target, open_sources = {}, set(order)
    while open_sources:
        left = sum(sizes.values()) - sum(target.values())
        share = {source: left * weight[source] / sum(weight[one] for one in open_sources) for source in open_sources}
        full = {source for source in open_sources if share[source] > 3 * sizes[source]}
        target |= {source: 3 * sizes[source] for source in full} if full else share
        open_sources = open_sources - full if full else set()
    return target


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_every_source_comes_near_its_plain_target(spark, table):
    folder = f"{data_root()}/{table}"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()
    source_of = {row.doc_id: row.source for row in rows}
    size_of = {row.doc_id: len((row.text or "").encode().split()) for row in rows}
    sizes = Counter()
    for doc_id, source in source_of.items():
        sizes[source] += size_of[doc_id]
    target, taken = plain_targets(sizes), Counter()
    for row in mixing.mix_report(spark, folder).collect():
        source = source_of[row.doc_id]
        assert (row.size, row.source_size) == (size_of[row.doc_id], sizes[source])
        assert row.target == pytest.approx(target[source]) and row.taken in [row.size * times for times in range(4)]
        taken[source] += row.taken
    assert all(abs(taken[source] - target[source]) <= 0.02 * target[source] for source in sizes)


def test_mix_meets_targets(spark):
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "case when id % 10 = 0 then null when id % 10 < 7 then 'a' else 'b' end as source",
        "repeat('w ', cast(id % 7 as int)) as text")
    work = Workspace(spark, "test")
    sizes, cuts = mixing.plan_mix(docs, work)
    size = {r.source: r.n for r in sizes.groupBy("source").agg({"size": "sum"}).toDF("source", "n").collect()}
    target = {r.source: r.target for r in cuts.collect()}
    total, limit = sum(size.values()), 3 * size[None]
    # Weights 1, 2 and 3 for a, b and null; null stops at three times its size.
    assert target[None] == min(limit, total / 2)
    assert target["b"] == pytest.approx(2 * target["a"]) and sum(target.values()) == pytest.approx(total)
    taken = Counter(r.source for r in mixing.mix_documents(spark, docs).collect() for _ in r.text.split())
    assert all(abs(taken[source] - target[source]) <= 6 for source in size)


def test_languages_are_recognised(spark, sf001):
    found = {r.doc_id: r for r in language.predict_languages(spark, sf001).collect()}
    labels = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang").collect()
    hits = [found[r.doc_id].lang_pred == r.lang for r in labels if found[r.doc_id].held_out]
    assert len(hits) > 100 and np.mean(hits) > 0.97


def test_missing_languages_are_filled_in(spark):
    texts = {"en": "the weather was nice and we went to the sea", "de": "das Wetter war schön und wir fuhren ans Meer"}
    rows = [(i, texts[lang], None if i % 5 == 0 else "und" if i % 5 == 1 else lang) for i, lang in enumerate(["en", "de"] * 20)]
    docs = spark.createDataFrame([*rows, (99, "12 34", "en")], "doc_id long, text string, lang string")
    found = language.keep_identified(docs)
    assert found.columns == docs.columns
    assert {row.doc_id: row.lang for row in found.collect()} == {i: ("en", "de")[i % 2] for i in range(40)}


def test_texts_without_letters_have_no_language(spark, odd_dir):
    folder, texts = odd_dir
    for row in language.predict_languages(spark, folder).collect():
        lettered = any(char.isalpha() for char in texts[row.doc_id] or "")
        assert (row.lang_pred != "und") == lettered and 0 <= row.score <= 1


def test_only_buckets_that_occur_are_counted():
    buckets, counts = language.ngram_counts("aaaa")
    # Pairs and triples of " aaaa ".
    assert len(buckets) == len(set(buckets)) <= 6 and sorted(counts)[-2:] == [2, 3] and counts.sum() == 9


def test_rare_languages_stay_in_a_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 300)
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "case when id < 3 then 'fi' when id < 1000 then 'fr' else 'en' end as lang",
        "case when id < 3 then 'yö' when id < 1000 then 'nuit' else 'night' end as text")
    languages, weights = language.train_language_model(docs)
    assert languages == ["en", "fi", "fr"]
    found = language.identify_languages(docs.where("doc_id in (0, 500, 5000)"), (languages, weights)).collect()
    assert all(row.lang_pred == row.lang for row in found)
    assert language.even_limit([3, 997, 5000], 300) == 148.5 and language.even_limit([3, 4], 7) == float("inf")


@pytest.mark.parametrize("lang", [None, "und", "en"])
def test_documents_stay_when_few_or_none_are_labelled(spark, lang):
    # The one document that may have a label is among those that predictions hold out from training.
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 0)
    texts = {held: "plain words", 101: "more words", 102: "12 34 !!", 103: "", 104: None}
    rows = [(i, text, lang if i == held else None) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {held, 101}


def test_fingerprints_see_shared_text():
    half = BASE[:len(BASE) // 2] + " ".join(f"new{i}" for i in range(60))
    assert phrases.fingerprint(None) == phrases.fingerprint("") == ""
    assert phrases.phrase_ends(b"aaab") == [1, 3, 4]
    prints = [set(bytes.fromhex(phrases.fingerprint(text))[i:i + 4] for i in range(0, 512, 4)) for text in (BASE, half, "zq " * 99)]
    assert len(prints[0] & prints[1]) > len(prints[0] & prints[2])


def test_shared_starts_are_parsed_once():
    # Made-up texts: originals, edits of their second half, and unrelated ones.
    chosen = random.Random(3)
    texts = [bytes(chosen.choices(b"abc ", k=size)) for size in (900, 40, 0, 1, 900)]
    texts += [text[:len(text) // 2] + bytes(chosen.choices(b"abc ", k=60)) for text in texts]
    parser, kept = phrases.PhraseParser(), 0
    for text in sorted(texts):
        before = dict(parser.longer)
        assert parser.phrase_ends(text) == phrases.phrase_ends(text)
        kept += len(before.items() & parser.longer.items()) if len(text) > 400 else 0
    assert kept > 100


def plain_fingerprint_sets(text):
    """The phrase set by its definition: each phrase is the shortest piece not seen before."""
    data, phrases_seen, start = text.encode(), set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases_seen:
            phrases_seen.add(data[start:end])
            start = end
    return phrases_seen


def test_likeness_is_the_share_of_common_phrases(spark):
    # Short enough for a fingerprint to hold every phrase.
    texts = ["abracadabra", "abracadabra cadabra", "the cat sat on the mat", "the cat sat on a mat", "ünï ünï", ""]
    rows = [(i, j, a, b, a) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    found = phrases.compare_edits(spark.createDataFrame(rows, "i int, j int, text string, edited string, other string"))
    for row in found.collect():
        a, b = plain_fingerprint_sets(texts[row.i]), plain_fingerprint_sets(texts[row.j])
        assert row.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1) and row.near_other == 1


def test_comparison_of_edits(spark):
    rows = [(1, BASE, BASE, None), (2, None, "", None), (3, "abc", None, "xyz")]
    found = phrases.compare_edits(spark.createDataFrame(rows, "text_id int, text string, edited string, other string"))
    assert {r.text_id: (r.near_edited, r.near_other) for r in found.collect()} == {1: (1, 0), 2: (1, 1), 3: (0, 0)}


def test_neighbours_are_mostly_the_true_ones(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 16)).round(3)
    vectors[100:140] = vectors[100]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] + [1.0] * 15), (2060, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in nearest.nearest_neighbours(table, table.vec_id % 20 == 0).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    assert set(found) == set(range(0, 1500, 20))
    hits = []
    for query, near in found.items():
        scores = vectors @ vectors[query]
        assert near == sorted(near, key=lambda pair: (-pair[1], pair[0])) and len(near) == 20
        assert np.allclose([score for _, score in near], scores[[i for i, _ in near]])
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:20]
        hits.append(len(set(order) & {i for i, _ in near}) / 20)
    assert np.mean(hits) >= 0.9


def test_small_tables_give_all_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(18, 8))
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table.vec_id >= 0).groupBy("query_id").count().collect()
    assert {row.query_id: row["count"] for row in found} == {i: 17 for i in range(18)}


def test_quality_model_orders_grades():
    random = np.random.default_rng(3)
    grades = random.integers(0, 3, 900)
    features = [np.unique(np.r_[random.integers(100, 200, 8), [int(grade)]]) for grade in grades]
    weights, thresholds = quality.fit_grades(features, grades)
    assert weights[0] < weights[1] < weights[2] and thresholds[0] < thresholds[1]


def test_dialogue_from_every_side(spark):
    # Invented chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"),
            (1, 3, "ann", "Bye"), (2, None, None, "alone"), (3, 0, "system", "only")]
    found = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by = {(r.conv_id, r.speaker): r for r in found}
    assert set(by) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = by[1, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end| ><|im_end|>\n"
                        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n")
    assert [ann.text[s.start:s.start + s.length] for s in ann.spans] == ["Hi < |im_end| >", "Bye"]


@pytest.mark.parametrize("step", [1, 1000])
def test_long_dialogue_stays_whole_from_every_side(spark, step):
    # Invented chat turns; "eve" speaks only once, early on.
    rows = [(1, 0, "system", "Be kind.")] + [
        (1, i * step, "eve" if i == 3 else ("ann", "bob")[i % 2], f"text {i}") for i in range(1, 700)]
    found = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(row.speaker for row in found) == ["ann", "bob", "eve"]
    for row in found:
        heads = ["system" if role == "system" else "assistant" if role == row.speaker else f"user name={role}"
                 for _, _, role, _ in rows]
        assert row.text == "".join(f"<|im_start|>{head}\n{said[3]}<|im_end|>\n" for head, said in zip(heads, rows))
        assert row.n_turns == 700
        assert ([row.text[s.start:s.start + s.length] for s in row.spans]
                == [text for _, _, role, text in rows if role == row.speaker])


def test_listed_rules_decide(spark):
    want = {
        "HTTP://A.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://org": ("org", "", None, None), "x.com/de/": ("", "", None, None), None: ("", "", None, None),
        "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"), "https://x.com/fr/#a": ("x.com", "/fr/", "com/fr/", "allow"),
    }
    rows = [(i, url) for i, url in enumerate(want)]
    for row in urls.judge_urls(spark.createDataFrame(rows * 2, "page_id long, url string")).collect():
        host, path, rule, verdict = want[rows[row.page_id][1]]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_looks_decide_where_no_rule_fits(spark):
    # Invented addresses: blocked ones have long numbers and parameters.
    def address(host, i, bad):
        return f"http://{host}/{i * 7919 % 10 ** 9:09d}?id={i}&ref={i * 31}" if bad else f"http://{host}/news/story"
    rules = (("com/", "allow"), ("com/0", "block"), ("com/1", "block"), ("com/2", "block"))
    rows = [(i, address("site.com", i, i % 2)) for i in range(600)] + [(i, address("site.net", i, i % 2)) for i in range(600, 900)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    hits = [(row.verdict == "block") == bool(row.page_id % 2) for row in found]
    assert len(hits) == 300 and np.mean(hits) > 0.95


def test_suffix_statistics_cover_all_labelled_urls(spark, monkeypatch):
    monkeypatch.setattr(urls, "TRAINING_URLS", 50)
    pages = spark.range(1000).selectExpr(
        "id as page_id", "concat('http://a.s', id % 250, '/') as url", "concat('a.s', id % 250) as host", "'/' as path",
        "if(id < 250, 'block', 'allow') as verdict")
    suffixes, usual, _ = urls.train_url_model(pages, Workspace(spark, "test"))
    found = {(row.suffix_share, row.suffix_blocked) for row in suffixes.collect()}
    assert suffixes.count() == 250 and found == {(0.004, 0.25)} and usual == 0.25


def test_pipeline_keeps_columns_and_clean_documents(spark, odd_dir):
    folder, _ = odd_dir
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = Workspace(spark, "test").save(stage(spark, docs, folder))
        assert after.columns == docs.columns, name
        docs = after
    ids = corpus_pipeline.encode(spark, docs, folder)
    assert ids.count() == docs.count() and ids.where("n_tokens = 0").count() == 0
