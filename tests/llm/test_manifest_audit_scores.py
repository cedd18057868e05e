"""The dataset manifest, the filter audit and the n-gram scores against plain versions of themselves."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabflow.llm import merkle_manifest, ngram_filter, queries
from tabflow.llm.merkle_manifest import build_manifest, fold, row_digest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, subroot string, row long"


def made_up(n=150):  # not a multiple of 7
    """Invented documents; some are null, blank, repeated, very long or without a language. Two columns are
    named like those that the operators return."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeinorst"), rng.integers(2, 9))) for _ in range(200)]
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(words, rng.integers(1, 400)))
        if i % 3 == 0 and i:
            odd = [text.upper(), text + " #1", None, "", "  \n\t", "Ünï ß x y A\x0bB", rows[i // 2][1], rows[i - 1][1]]
            text = odd[i // 3 % len(odd)]
        lang = [None, "de", "en", "fr"][rng.integers(0, 4)] if i else "lone"
        rows.append((7 * i % n, text, lang, None if i % 11 == 0 else "web", None if i % 13 == 0 else len(text or ""), "kept", 7))
    return rows + [(n + 1, " ".join(words * 300), "en", "web", 1, "kept", 7)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with these documents and labels for two thirds of them."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = made_up()
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], r[0] % 2, int(r[0] % 5 == 0)) for r in rows if r[0] % 3], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout=2):
    """The root over ``nodes`` and for each of them the siblings of every level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                for leaf in under[at]:
                    proofs[leaf].append("".join(nodes[j] for j in run if j != at))
        under = [[leaf for at in run for leaf in under[at]] for run in runs]
        nodes = [sha(*[nodes[j] for j in run]) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows, fanout=2):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, more=0: sha(*map(field, [r[0], r[3], r[2], r[4] if r[4] is None else r[4] + more, r[1]]))
    trees = defaultdict(list)
    for r in sorted(rows):
        trees[r[2]].append(r)
    order = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    built = [plain_tree([leaf(r) for r in trees[k]], fanout) for k in order]
    root, above = plain_tree([b[0] for b in built], fanout)
    return {r[0]: (leaf(r), subroot, root, sha("".join(own + up)), leaf(r, 1) != leaf(r) and zlib.crc32(str(r[0]).encode()) % 7 == 0)
            for k, (subroot, proofs), up in zip(order, built, above) for r, own in zip(trees[k], proofs)}


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_plain_tree(spark, folder, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)  # few levels: several blocks above each other
    found = queries.dataset_manifest(spark, folder).collect()
    wanted = plain_manifest(made_up())
    assert len(found) == len(wanted) and any(w[4] for w in wanted.values())
    for r in found:
        *same, changed = wanted[r["doc_id"]]
        assert [r["leaf"], r["subroot"], r["root"], r["proof_sha256"]] == same
        assert r["verified"] == (r["folded_root"] == r["root"]) == (not changed)


def test_manifest_of_few_rows_and_wide_runs(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEVELS", 1)
    docs = spark.createDataFrame(made_up(40), DOCS)
    leaf = row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    build = lambda d, fanout=2: build_manifest(d, leaf, ["doc_id"], fanout=fanout).withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()
    wide, wanted = build(docs, 3), plain_manifest(made_up(40), 3)
    assert all(r["root"] == r["folded"] == wanted[r["doc_id"]][2] for r in wide)
    one = build(docs.where("doc_id = 3"))
    assert one[0]["root"] == one[0]["subroot"] == one[0]["leaf"] and one[0]["path"] == []
    twice = build(docs.where("doc_id < 3").union(docs.where("doc_id < 3")).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))))
    assert len(twice) == 7 and len({r["root"] for r in twice}) == 1 and all(r["folded"] == r["root"] for r in twice)
    assert build(docs.limit(0)) == []


def plain_failures(rows):
    first, fails = {}, {f: set() for f in "ABCDE"}
    for r in sorted(rows):
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": bool(re.search(r"[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "E": first.setdefault(text, r[0]) < r[0]}
        for f, failed in tests.items():
            fails[f] |= {r[0]} if failed else set()
    return fails


def test_audit_equals_applying_the_filters_in_every_order(spark, folder):
    rows = made_up()
    fails, ids = plain_failures(rows), defaultdict(set)
    for r in rows:
        ids[r[2] or ""].add(r[0])
    good, toxic = ({r[0] for r in rows if r[0] % 3 and r[0] % m == k} for m, k in ((2, 1), (5, 0)))
    assert all(fails.values())
    wanted, shapley = {}, Counter()
    for part, order in itertools.product(ids, itertools.permutations("ABCDE")):
        left = ids[part]
        for step, f in enumerate(order, 1):
            own, gone = fails[f] & ids[part], left & fails[f]
            left = left - gone
            alone = own - set().union(*[fails[g] for g in "ABCDE" if g != f])
            wanted[part, "".join(order), step] = (len(left), len(gone), len(own - gone), len(alone), len(gone & good), len(gone & toxic), f)
            shapley[part, f] += len(gone)
    found = queries.filter_interactions(spark, folder).collect()
    assert len(found) == len(wanted)
    for r in found:
        *counts, f = wanted[tuple(r[:3])]
        assert list(r[3:]) == [*counts, shapley[r["part"], f]]


def test_audit_of_nothing_and_of_repeated_rows(spark, folder, tmp_path):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    for name, rows in (("none", docs.limit(0)), ("twice", docs.union(docs))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert queries.filter_interactions(spark, f"{tmp_path}/none").count() == 0
    once, twice = (queries.filter_interactions(spark, f).where("part = 'en' and filter_order = 'EDCBA'").orderBy("step").collect() for f in (folder, f"{tmp_path}/twice"))
    assert [r["kept"] for r in twice] == [2 * r["kept"] for r in once]


def plain_tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("segment,frequent", [(128 << 20, 1_000_000), (1000, 30)])
def test_scores_count_every_token_and_beat_word_counts(spark, folder, monkeypatch, segment, frequent):
    monkeypatch.setattr(ngram_filter, "SEGMENT_BYTES", segment)  # the second case: several passes, most words joined
    monkeypatch.setattr(ngram_filter, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_filter, "PIECE_TOKENS", 10_000)
    rows = made_up()
    held = {r[0]: zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows}
    counts = Counter(t for r in rows if not held[r[0]] for t in plain_tokens(r[1]))
    total, different = sum(counts.values()), len(counts)
    found = {r["doc_id"]: r for r in queries.corpus_scores(spark, folder).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        tokens, r = plain_tokens(text), found[doc_id]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[doc_id], len(tokens), total)
        assert r["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + different + 1)) for t in tokens))
        assert r["score"] < 0
    # The long text repeats its words in one order, which the model has seen unless it is held out.
    longest = found[max(found)]
    assert longest["held_out"] or longest["score"] > 0.3 * longest["base_score"]


def test_filter_gives_counts_back(spark):
    texts = ["a b a b c", "a b", None, "c " * 1000]
    keys, sizes = ngram_filter.token_keys(pa.array(texts))
    assert sizes.tolist() == [6, 3, 1, 1001]
    ngrams = ngram_filter.ngram_keys(keys, sizes, 3)
    plain = [[tuple(([None] + plain_tokens(t))[max(i - n + 2, 0):i + 2]) for t in texts for i in range(len(plain_tokens(t)))] for n in (1, 2, 3)]
    for n, (found, wanted) in enumerate(zip(ngrams, plain), 1):
        whole = [len(w) == n for w in wanted]
        assert [k != 0 for k in found.tolist()] == whole
        assert len({k for k, x in zip(found.tolist(), whole) if x}) == len({w for w, x in zip(wanted, whole) if x})
    unique, counts = np.unique(ngrams[1], return_counts=True)
    bits = ngram_filter._bloom(unique, counts)
    levels = ngram_filter._probe(unique, 1, np.array([0]), np.array([len(bits)]), bits)
    assert (levels >= ngram_filter._level(counts)).all() and (levels == ngram_filter._level(counts)).mean() > 0.8
    absent = np.random.default_rng(0).integers(1, 1 << 63, 5000).astype(np.uint64)
    assert (ngram_filter._probe(absent, 1, np.array([0]), np.array([len(bits)]), bits) > 0).mean() < 0.1


def test_filter_looks_repeated_words_up_once(monkeypatch):
    words, counts = np.arange(1, 101).astype(np.uint64), np.full(100, 4)
    bits = ngram_filter._bloom(words, counts)
    probed, places = [], ngram_filter._places
    monkeypatch.setattr(ngram_filter, "_places", lambda keys, *rest: probed.append(len(keys)) or places(keys, *rest))
    probe = lambda keys: ngram_filter._probe(keys, 1, np.array([0]), np.array([len(bits)]), bits)
    once = probe(words)
    looked_up = sum(probed)
    assert (once >= 3).all() and (probe(np.tile(words, 50)) == np.tile(once, 50)).all()
    assert sum(probed) == 2 * looked_up


def test_tokens_of_a_slice_are_those_of_its_texts():
    texts = pa.array(["First text", "Second one here", "The THIRD text", "last"])
    for start in range(len(texts)):
        (keys, sizes), (wanted, lengths) = map(ngram_filter.token_keys, (texts.slice(start), pa.array(texts.slice(start).to_pylist())))
        assert sizes.tolist() == lengths.tolist() and keys.tolist() == wanted.tolist()


def test_scores_without_training_texts_and_of_an_empty_table(spark):
    docs = spark.createDataFrame(made_up(20), DOCS)
    model = ngram_filter.fit_ngrams(docs, F.lit(False))
    rows = ngram_filter.score_texts(docs, model, ["doc_id"]).collect()
    assert len(rows) == 21 and all(r["n_known"] == 0 and r["base_score"] == r["score"] == 0 for r in rows)
    model = ngram_filter.fit_ngrams(docs, F.lit(True), order=3)
    assert ngram_filter.score_texts(docs.limit(0), model, ["doc_id"]).collect() == []
    assert ngram_filter.score_texts(docs, model, ["doc_id"]).where("score > base_score").count() > 10
    assert ngram_filter.fit_ngrams(docs.limit(0), F.lit(True)).tokens == 0
