"""Text operators against plain versions of themselves, on small made-up rows that include
nulls, blanks, repeated rows, long texts and an empty table."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.ipc
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm import language_id, latent_overlap, personal_data, simhash, source_mixing, token_files, vector_search
from tabflow.llm.boosted_trees import fit_boosted_trees
from tabflow.llm.components import component_roots
from tabflow.llm.line_runs import drop_repeated_runs
from tabflow.llm.quality import fit_quality, keep_good, score_quality, statistics
from tabflow.llm.queries import END_ID, personal_data as personal_data_query, tokenizer_path
from tabflow.llm.toxicity import INSULTS, SEED_WEIGHT, ToxicityModel, fit_toxicity, score_toxicity
from tabflow.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, label int, count long"


def made_up(seed=1, n=60):
    """Invented sentences; a few rows are null, blank, repeated or very long."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéinorstu") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    text = lambda k: " ".join(rng.choice(words) for _ in range(k)) + rng.choice([".", "", "!!", "\n"])
    rows = [(i, text(rng.randint(1, 80)), rng.choice(["en", None]), rng.choice(["a", "b", None, ""]), i % 2, 1) for i in range(n)]
    copy = rows[5][1]
    odd = [None, "", " \n\t", "x", text(20_000), copy, copy + " end", copy.upper()]
    return rows + [(n + i, t, None, "a", None, None) for i, t in enumerate(odd)] + [rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files_know_the_names_of_s3():
    for scheme in ("s3", "s3a", "s3n"):
        files, path = token_files.open_folder(f"{scheme}://bucket/tokens?region=us-east-1")
        assert (files.type_name, path) == ("s3", "bucket/tokens")


def test_token_files_round_trip(spark, docs, nothing):
    tokenizer, folder = Tokenizer.from_file(tokenizer_path()), work_dir(spark, "tokens")
    parts = token_files.write_token_files(docs, tokenizer_path(), folder, END_ID, length=64)
    found = [tuple(r) for r in token_files.read_token_documents(spark, folder, parts).orderBy("start").collect()]
    start, wanted, stream = 0, [], []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [END_ID]
        wanted.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
        stream += ids
    assert found == wanted
    read = []
    for part in parts.orderBy("part").collect():
        with pa.memory_map(f"{folder.removeprefix('file://')}/{part.sequences}") as f:
            for i in range((batches := pa.ipc.open_file(f)).num_record_batches):
                batch = batches.get_batch(i)
                assert batch.schema.field("tokens").type.list_size == 64
                read += batch["tokens"].flatten().to_numpy()[batch["mask"].flatten().to_numpy(zero_copy_only=False)].tolist()
    assert read == stream
    folder = work_dir(spark, "tokens")
    assert token_files.read_token_documents(spark, folder, token_files.write_token_files(nothing, tokenizer_path(), folder, END_ID)).count() == 0


def test_chunks_encode_like_whole_texts():
    encoder, tokenizer = token_files.ChunkEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    assert encoder.by_chunk
    texts = ["It's A'b, c.d!? (E) f-g_h #1 2nd", "ÉÀ é.à; Straße. İi ΑΣ. ₂x", "áb ≠ \x01 x\x01y <|endoftext|>", "", "x" * 5000]
    wanted = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, encoder.dtype).tobytes() for t in texts]
    assert encoder.encode([t.encode() for t in texts]) == wanted == encoder.encode([t.encode() for t in texts])


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_personal_data_patterns():
    rng = random.Random(4)  # made-up fragments; none is anyone's data
    pieces = ["a.b@c.de", "@", "x@y", "@@", "a@b.c@d.e", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1111-0",
              "+1 (555) 010-9999", "+", "12", "é", " ", "-", ".", "\n"]
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 9)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_personal_data_field_adds_loose_spellings(spark):
    # Made-up addresses and numbers.
    text = "write to mara.lind(at)example[dot]org or call (555) 010-4477 now, version 3.2.18 of 2023-04-11"
    rows = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert not rows[0].patterns and not rows[1].spans and not rows[2].spans
    assert {(s.kind, text[s.start:s.end]) for s in rows[0].spans} == {("email", "mara.lind(at)example[dot]org"), ("phone", "(555) 010-4477")}


def test_source_mix_keeps_shares_and_rows(spark, docs, nothing):
    rows = [(i, "x", "big" if i % 3 else f"small{i % 2}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = spark.createDataFrame([("big", 5.0), ("small0", 3.0), ("small1", 2.0)], "source string, weight double")
    found = source_mixing.mix_sources(table, targets, block_rows=4).orderBy("mix_slot", "mix_rank").collect()
    assert sorted(r.doc_id for r in found) == list(range(3000))
    blocks, seen = [(r.mix_slot, r.source) for r in found], defaultdict(int)
    assert len(set(blocks)) == 3000 / 4 and len({s for s, _ in blocks}) == 3000 / 4
    for slot, source in sorted(set(blocks)):
        seen[source] += 1
        if slot < 400:  # no source has run out yet
            assert all(abs(seen[s] - w * (slot + 1)) < 1 for s, w in (("big", 0.5), ("small0", 0.3), ("small1", 0.2)))
    assert source_mixing.in_mixed_order(docs, source_mixing.source_targets(docs)).columns == docs.columns
    assert source_mixing.mix_sources(docs, source_mixing.source_targets(docs)).count() == docs.count()
    assert source_mixing.mix_sources(nothing, source_mixing.source_targets(nothing)).count() == 0


@pytest.mark.parametrize("weights,slots", [([0.50049, 0.3, 0.19951], 100_000), ([70] + [1] * 999, 4_000), ([3.0, 1, 40, 0.2, 7, 7, 11, 5, 0.01, 2], 30_000)])
def test_sources_stay_within_a_block_of_their_targets(spark, weights, slots):
    share = np.array(weights) / sum(weights)
    shares = spark.createDataFrame([(f"{i:04}", float(w)) for i, w in enumerate(share)], "__source string, share double")
    found = source_mixing.slot_table(shares, slots).orderBy("mix_slot").toPandas()
    assert (found.mix_slot == np.arange(len(found))).all() and len(found) >= slots
    had = found["__source"].astype(int).to_numpy()
    for i, w in enumerate(share):
        assert (found.block[had == i].sort_values() == np.arange((had == i).sum())).all()
        assert np.abs(np.cumsum(had == i) - w * np.arange(1, len(had) + 1)).max() < 1 + 1e-5


def test_sources_without_a_target_come_last(spark, docs):
    found = source_mixing.mix_sources(docs, spark.createDataFrame([("a", 1.0), ("b", None)], "source string, weight double"), 4).collect()
    assert len(found) == docs.count()
    assert max(r.mix_slot for r in found if r.source == "a") < min(r.mix_slot for r in found if r.source != "a")
    clash = docs.withColumns({"mix_slot": F.lit("kept"), "mix_rank": F.lit(None)})
    mixed = source_mixing.in_mixed_order(clash, source_mixing.source_targets(docs))
    assert mixed.columns == clash.columns and mixed.where("mix_slot = 'kept'").count() == docs.count()


def test_vector_search_matches_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=12).tolist()) for i in range(700)] + [(700, None), (701, [None] * 12), (702, [float("nan")] * 12), (703, [0.0] * 12)]
    vectors[50] = (50, vectors[49][1])  # equal scores
    table = vector_search.scaled(spark.createDataFrame(vectors + vectors[:9], "vec_id long, embedding array<double>").repartition(3))
    found = vector_search.top_k(table.where("vec_id % 50 = 0"), table).collect()
    ids = np.array([i for i, _ in vectors if i not in (700, 701, 702)])
    scaled = np.array([np.floor(256 * np.array(v)) for i, v in vectors if i in set(ids)], np.int64)
    wanted = []
    for i in ids[ids % 50 == 0]:
        score = scaled @ scaled[ids == i][0]
        best = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:5]
        wanted += [(i, r + 1, ids[j], score[j]) for r, j in enumerate(best)]
    assert sorted(map(tuple, found)) == wanted
    assert vector_search.top_k(table.limit(0), table).count() == vector_search.top_k(table, table.limit(0)).count() == 0


def test_language_network_on_unseen_rows(spark, nothing):
    rng = random.Random(3)
    syllables = {"en": "th ing er the and".split(), "de": "sch ung ein der ü".split(), "es": "ción ado que ñ la".split()}
    text = lambda lang, k: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(k))
    rows = [(i, text(lang, rng.randint(8, 200)), lang) for i in range(600) for lang in [list(syllables)[i % 3]]]
    table = spark.createDataFrame(rows + [(600, None, "en"), (601, "12 !", None), (602, "", "de"), (603, "3 × 4 ÷ 2", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict_languages(table, language_id.fit_language_network(table)).collect()}
    unseen = [(i, lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(unseen) > 100 and np.mean([found[i].lang_pred == lang for i, lang in unseen]) > 0.97
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in range(600, 604)) and len(found) == 604
    assert language_id.fit_language_network(nothing) is None
    assert language_id.predict_languages(table, None).where("lang_pred != 'und'").count() == 0


def test_language_network_gradients():
    network = language_id.ByteNetwork(["a", "b"])
    network.weights = [w.astype(float) for w in network.weights]
    cut, wanted = language_id.windows([b"some words here", b"andere W\xc3\xb6rter"])[0], np.array([0, 1])
    loss = lambda: -np.log(network.probabilities(cut)[[0, 1], wanted]).mean()
    for weights, slope in zip(network.weights, network.gradients(cut, wanted)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights[at] += 1e-5
        up = loss()
        weights[at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(slope[at], rel=1e-2)
        weights[at] += 1e-5


def test_toxic_clauses():
    # Made-up insults.
    measure = ToxicityModel(dict.fromkeys(INSULTS, SEED_WEIGHT)).measurer()
    score = lambda t: measure(t.encode())[0]
    assert score("you are an idiot") > score("what an idiot") > score("not an idiot") > 0 == score("a fine day")
    assert score("you idiot") > score("he said you idiot") and measure(None)[:2] == measure(b"")[:2] == (0, 0)
    assert score("you. an idiot") == score("an idiot"), "a clause ends at a full stop"


def test_toxicity_learns_terms(spark, nothing):
    rng = random.Random(8)  # made-up words; "grubel" stands for an insult that no list holds
    text = lambda toxic: " ".join(rng.choice(["lorem", "amet", "dolor", "sit", "elit"]) + str() for _ in range(30)) + (" du grubelkopf!" if toxic else ".")
    rows = [(i, text(i % 4 == 0) + f" {'abcdefghij'[i % 10]}{i}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(1, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    unseen = [(i, t) for i, _, t in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert unseen and all((found[i] >= 0.5) == bool(t) for i, t in unseen)
    assert found[900] < 0.5 and found[901] < 0.5
    plain = fit_toxicity(nothing, labels.limit(0))
    assert score_toxicity(docs, plain).where("score >= 0.5").count() == 0


def plain_runs(rows, least):
    """Later copies of repeated runs of lines with at least so many words, by brute force."""
    lines = {i: [(k, x) for k, x in enumerate(t.split("\n")) if x.strip()] for i, t in rows if t}
    first, gone = {}, set()
    for i in sorted(lines):
        for a in range(len(lines[i])):
            for b in range(a + 1, len(lines[i]) + 1):
                run = tuple(x for _, x in lines[i][a:b])
                if sum(len(x.split()) for x in run) >= least:
                    d, at = first.setdefault(run, (i, a))
                    if (d, at) != (i, a):
                        gone |= {(i, lines[i][j][0]) for j in range(max(a, at + b - a) if d == i else a, b)}
    return {i: t and "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in rows}


def test_repeated_runs_match_brute_force(spark, nothing):
    rng = random.Random(6)
    line = lambda: " ".join(rng.choice("ab") for _ in range(rng.randint(0, 3)))
    rows = [(i, "\n".join(line() for _ in range(rng.randint(0, 14)))) for i in range(40)] + [(40, None), (41, "a b\n" * 30)]
    found = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), min_words=6)
    assert {r.doc_id: r.text for r in found.collect()} == plain_runs(rows, 6)
    assert drop_repeated_runs(nothing).count() == 0


def test_boosted_trees_learn_an_interaction():
    rows = np.random.default_rng(5).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0) != (rows[:, 1] > 0)).astype(float)
    model = fit_boosted_trees(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    assert fit_boosted_trees(rows[:0], labels[:0]).score(rows[:3]).tolist() == [0.5] * 3


def test_quality_scores_and_filter(spark, docs, nothing):
    rows = [(i, "A fine and varied sentence number %d, with words." % i if i % 2 else "buy buy buy buy buy ### !!! %d" % i, i % 2) for i in range(400)]
    table = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = fit_quality(table, spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int"))
    found = {r.doc_id: r.score for r in score_quality(table, model).collect()}
    assert all((found[i] > 0.5) == bool(q) for i, _, q in rows if zlib.crc32(str(i).encode()) % 5 == 0)
    kept = keep_good(table, model, 0.5)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {i for i, s in found.items() if s >= 0.5}
    assert keep_good(nothing, model, 0.5).count() == 0 and score_quality(docs, model).count() == docs.count()
    assert np.isfinite(statistics([None, b"", b" ", b"x"])).all()


def test_benchmark_passages_and_paraphrases(spark, nothing):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghijklmno") for _ in range(6)) for _ in range(4000)]
    text = lambda k: " ".join(rng.choice(words) for _ in range(k))
    items = [(i, text(rng.randint(15, 60))) for i in range(30)]
    docs = [(i, text(300)) for i in range(60)]
    for i, passage in items[:10]:
        docs[i] = (i, f"{text(rng.randint(0, 200))} {passage.upper()}! {text(100)}")
    changed = items[10][1].split()
    changed[4:6] = ["in", "other", "words"]
    docs[10] = (10, f"{text(50)} {' '.join(changed)} {text(50)}")
    docs += [(60, None), (61, ""), (62, text(30_000) + " " + items[11][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items + [(98, None), (None, "no id"), (99, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in latent_overlap.benchmark_overlaps(table, benchmark).collect()}
    assert found == {(i, i) for i in range(11)} | {(62, 11)}
    assert {r.doc_id for r in latent_overlap.without_overlaps(table, benchmark).collect()} == set(range(11, 62))
    assert latent_overlap.benchmark_overlaps(table, benchmark.limit(0)).count() == latent_overlap.benchmark_overlaps(nothing, benchmark).count() == 0


def invented_texts(rng, n_words):
    """Texts of made-up words, of which some are frequent and most are rare."""
    words = ["".join(rng.choice("abcdefghijklmno") for _ in range(6)) for _ in range(n_words)]
    weights = [1 / (i + 20) for i in range(n_words)]
    return lambda k: " ".join(rng.choices(words, weights, k=k))


def test_benchmark_passages_in_many_documents_and_small_tables(spark):
    text = invented_texts(random.Random(10), 3000)
    items = [(i, text(25)) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [(i, f"{text(70)} {items[0][1] if i % 3 == 0 else ''} {text(70)}") for i in range(90)]
    for rows in (docs, docs[:3]):
        found = latent_overlap.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, 0) for i in range(0, len(rows), 3)}


def test_short_passages_of_a_large_benchmark(spark):
    rng = random.Random(11)
    text = invented_texts(rng, 6000)
    items = [(i, text(rng.randint(15, 30))) for i in range(3000)]
    docs = [(i, f"{text(rng.randint(40, 90))} {items[i][1]} {text(60)}") for i in range(300)]
    found = latent_overlap.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(300)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(docs, nothing):
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    first = {g: min(r.doc_id for r, h in zip(rows, group) if h == g) for g in set(group)}
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted(
        (r.doc_id, f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group))
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert simhash.near_duplicate_groups(nothing).count() == simhash.one_per_group(nothing).count() == 0


@pytest.mark.parametrize("limit", [5, 100_000])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, limit):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(6):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4])))
            values.add(v)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), limit=limit).collect()
    near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]

    def groups(pairs):
        root = {v: v for v in signed}
        for _ in signed:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root
    assert near and {frozenset(x) for x in map(tuple, links)} <= {frozenset(x) for x in near}
    assert groups([tuple(r) for r in links]) == groups(near)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(
        spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    found = {r.node: r.root for r in component_roots(links).collect()}
    assert found == dict.fromkeys(range(201), 0) | {900: 900, 901: 900}


def test_whole_tables_of_odd_rows(spark, odd_dir):
    assert personal_data_query(spark, odd_dir).count() == spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
