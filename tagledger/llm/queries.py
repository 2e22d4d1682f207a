"""The corpus operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.llm import (
    bpe, decontamination, language_model, lexical_search, neighbours, quality, secrets, sharding, simhash, token_counts, toxicity, url_filter,
)
from tagledger.session import read_table


#: Least score of a document that is good enough.
QUALITY_THRESHOLD = 0.3


def held_out(remainder: int) -> Column:
    """Whether a document is kept from training: crc32 of its id as text, modulo 5; a null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def tokenizer_spec(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents")
    coded = bpe.encode_texts(docs, tokenizer_spec(), decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secrets.scan_texts(read_table(spark, folder, "documents")).select("row.doc_id", "made.spans")
    base = F.filter("spans", lambda s: s.kind != "literal")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model trained on four fifths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out(1).alias("held_out"))
    model = language_model.train(docs.where(~F.col("held_out")))
    return language_model.score_texts(docs, model, keep=("doc_id", "held_out"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from labels of four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    machine = quality.train(docs, read_table(spark, folder, "labels"), ~held_out(0))
    found = quality.score_texts(docs, machine).select("row.doc_id", "made.score")
    return found.select("doc_id", held_out(0).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from labels of four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    network = toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out(0))
    found = toxicity.score_texts(docs, network).select("row.doc_id", "made.score")
    return found.select("doc_id", held_out(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the words that hold it and their similarity."""
    docs = read_table(spark, folder, "documents")
    blocks = decontamination.benchmark_blocks(read_table(spark, folder, "benchmark"))
    found = (decontamination.find_items(docs, b).select("row.doc_id", F.explode("made.matches").alias("m")) for b in blocks)
    return reduce(DataFrame.unionByName, found).select("doc_id", "m.*")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens under the byte-level vocabulary read as a unigram model."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), token_counts.rank_scores(tokenizer_spec()))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)


#: Curated verdicts on hosts and paths.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which listed rule."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their shared terms."""
    items = lexical_search.query_blocks(read_table(spark, folder, "benchmark"))
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), items, k=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, checksum and place in one of 16 shards, and its shard once there are 17."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.place_rows(docs, key=("doc_id",), shards=16)
    return placed.select("row.*", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
