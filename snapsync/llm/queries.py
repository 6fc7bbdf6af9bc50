"""The corpus operators over stored tables, each with its production settings and reduced to checkable columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.llm import align, bpe, chat, jaccard, language, packing, quality, repair, secrets, shards, token_files, topk, vectors
from snapsync.llm.tokens import tokenizer_file
from snapsync.session import run_dir
from snapsync.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted as one text, and what can be read back from it."""
    return chat.read_back(chat.format_conversations(conversations))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many each rule finds, and all places as text."""
    docs = _documents(spark, data_dir)
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.sha2(secrets.written(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), base, secrets.written(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share three quarters of their five-word shingles."""
    return jaccard.jaccard_classes(_documents(spark, data_dir), words=5, percent=75)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents tokenized and packed into sequences of 4096 ids."""
    return packing.pack_documents(_documents(spark, data_dir), tokenizer_file(tokenizers, WORD_TOKENIZER), capacity=4096, end_id=1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def token_file_contents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' token ids written to compact files in a new shared folder, and read back from there."""
    path = run_dir(spark, "token-files")
    token_files.write_tokens(_documents(spark, data_dir), tokenizer_file(tokenizers, WORD_TOKENIZER), path, end_id=1)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    stored = spark.read.parquet(table_path(data_dir, "embeddings"))
    rows = stored.select("vec_id", topk.fixed_point(F.col("embedding"), 256).alias("vector"))
    return topk.top_k(rows, rows.where(F.col("vec_id") % 50 == 0), k=5)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 24 shards at random."""
    return shards.shuffle_into_shards(_documents(spark, data_dir), shards=24)


def byte_pair_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents encoded with byte-pair encoding and decoded again."""
    path = tokenizer_file(tokenizers, BYTE_TOKENIZER)
    decoded = bpe.decode_ids(bpe.encode_texts(_documents(spark, data_dir), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more to each other."""
    stored = spark.read.parquet(table_path(data_dir, "embeddings"))
    return vectors.near_duplicates(stored.select("vec_id", vectors.unit_vector(F.col("embedding")).alias("vector")), cosine=0.9)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from three quarters of the labels."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = quality.score(docs.select("doc_id", "text"), quality.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' tokens by two tokenizers, aligned by the bytes they cover."""
    return align.align_tokenizers(_documents(spark, data_dir), tokenizer_file(tokenizers, BYTE_TOKENIZER), tokenizer_file(tokenizers, PIECE_TOKENIZER))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """What every conversation needs to become well formed, without the turns themselves."""
    return repair.repair_conversations(conversations).drop("roles", "texts")
