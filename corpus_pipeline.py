"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept. All but the last return
documents with the columns they came with. Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.llm import jaccard, language, packing, secrets
from snapsync.llm.queries import WORD_TOKENIZER
from snapsync.llm.tokens import tokenizer_file
from snapsync.session import run_dir
from snapsync.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those unlike every language among the labelled ones."""
    # The rows travel in a column of their own, so that the verdict replaces none of theirs.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return language.identify(rows, language.train(docs)).where("not rejected").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return jaccard.keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts; every document stays."""
    return secrets.mask_secrets(docs, secrets.train(secrets.labelled_samples(docs)))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs, tokenizer_file(None, WORD_TOKENIZER))


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
