"""A training corpus from raw documents: good texts, one of each group of near duplicates,
free of benchmark passages, mixed over sources and written as token files.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns
of ``docs``."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.latent_overlap import without_overlaps
from tabflow.llm.quality import fit_quality, keep_good
from tabflow.llm.queries import END_ID, QUALITY_BAR, tokenizer_path
from tabflow.llm.simhash import one_per_group
from tabflow.llm.source_mixing import in_mixed_order, source_targets
from tabflow.llm.texts import read_table
from tabflow.llm.token_files import read_token_documents, write_token_files
from tabflow.session import materialize, work_dir

CACHED_CHUNKS = 200_000  # Python workers keep memory of the stages before


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return keep_good(docs, fit_quality(docs, read_table(spark, data_dir, "labels")), QUALITY_BAR)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_per_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark text."""
    return without_overlaps(docs, read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lays all documents out so that sources alternate by the square root of their size."""
    return in_mixed_order(docs, source_targets(docs))


def file_order(docs: DataFrame) -> list[str | Column]:
    """The order of the rows in the files that ``docs`` was read from; doc_id if it was not."""
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*order)
    except AnalysisException:
        return ["doc_id"]
    return order


def token_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the documents as token files, in the order of the mix; returns each one's place there."""
    folder = work_dir(spark, "token-files")
    parts = write_token_files(docs, tokenizer_path(), folder, END_ID, file_order(docs), cached_chunks=CACHED_CHUNKS)
    return read_token_documents(spark, folder, parts)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token files", token_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
