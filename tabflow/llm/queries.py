"""The operators applied to the tables of a data folder, one function per query.

Each takes (spark, data_dir) and returns one DataFrame over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.filter_audit import audit_filters, later_copies, text_failures
from tabflow.llm.language_id import fit_language_network, predict_languages
from tabflow.llm.latent_overlap import benchmark_overlaps
from tabflow.llm.line_runs import drop_repeated_runs
from tabflow.llm.merkle_manifest import build_manifest, fold, proof_digest, row_digest
from tabflow.llm.ngram_filter import fit_ngrams, score_texts
from tabflow.llm.personal_data import KINDS, find_personal_data
from tabflow.llm.quality import fit_quality, score_quality
from tabflow.llm.simhash import near_duplicate_groups
from tabflow.llm.source_mixing import mix_sources, source_targets
from tabflow.llm.texts import hash_fold, read_table
from tabflow.llm.token_files import read_token_documents, write_token_files
from tabflow.llm.toxicity import fit_toxicity, score_toxicity
from tabflow.llm.vector_search import scaled, top_k
from tabflow.session import materialize, work_dir

END_ID = 2
TOKENIZER = "word_bpe_49k.json"
QUALITY_BAR = 0.3
TOXIC_BAR = 0.5


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back each one's place, length and checksum."""
    folder = work_dir(spark, "token-files")
    parts = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_path(), folder, END_ID)
    return read_token_documents(spark, folder, parts)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the patterns' spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda kind: F.size(F.filter("patterns", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined("patterns"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's slot in an interleaving of the sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, source_targets(docs)).select("doc_id", "source", "mix_slot", "mix_rank")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth id."""
    vectors = scaled(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(hash_fold("doc_id", folds) == fold, F.lit(False)).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language predicted for every document."""
    docs = read_table(spark, data_dir, "documents")
    return predict_languages(docs, fit_language_network(docs)).select("doc_id", _held_out(4, 2), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= TOXIC_BAR).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a text of the benchmark, with the item."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle manifest of all documents. Every seventh one by hash is also folded with a changed
    length, which shows that its root then differs."""
    docs = read_table(spark, data_dir, "documents")
    leaf = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.when(hash_fold("doc_id", 7) == 0, leaf(F.col("n_chars") + 1))
    manifest = build_manifest(docs, leaf(F.col("n_chars")), ["doc_id", changed.alias("changed")])
    return manifest.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                           fold(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, by language: four by the text's looks, E for
    texts that an earlier document holds too."""
    text = F.coalesce("text", F.lit(""))
    marks = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(f) for f, c in text_failures(text).items()])
    mark = lambda c, name: F.coalesce((F.col(c) == 1).cast("long"), F.lit(0)).alias(name)
    rows = docs.join(marks, "doc_id", "left").select(*docs.columns, mark("quality", "good"), mark("toxic", "toxic"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "filter-marks")
    failing = {f: rows.where(f) for f in "ABCD"} | {"E": later_copies(rows)}
    return audit_filters(rows, failing, "part", ["good", "toxic"])


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document by a bigram model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _held_out(7, 2)
    model = fit_ngrams(docs, ~held_out)
    return score_texts(docs, model, ["doc_id", held_out]).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
