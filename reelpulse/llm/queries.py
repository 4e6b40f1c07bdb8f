"""The operators of this package applied to a folder of Parquet tables.

Every function takes (spark, root) and reads whole tables: ``documents``
(doc_id, text, ...), ``labels`` (doc_id, toxic, ...), ``pages`` (page_id, url,
...) and ``embeddings`` (vec_id, embedding, ...).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import collocations, license_scan, nearest, packing, piece_encoding, pivot_search, secret_scan, simhash_dedup, token_counts, toxicity, url_filter, vector_dedup
from reelpulse.llm.memory import take_small_batches
from reelpulse.llm.url_filter import Rule
from reelpulse.session import written

#: Tokens per training sequence.
SEQUENCE_TOKENS = 2048
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 5) = 0"
#: Site rules: the verdict for a host with its subdomains, under a path.
SITE_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
#: Hosts and paths that no rule names but whose wording marks spam.
SPAM_GLOBS = ["*spam*/**", "*casino*/**", "*cheap-*/**", "*-pills.*/**", "*adult*/**"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    take_small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest.nearest_neighbours(table(spark, root, "embeddings"), "vec_id % 50 = 0", k=5)


def largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the largest inner product with every fiftieth one, in steps of 1/256."""
    vectors = table(spark, root, "embeddings").withColumn("vector", pivot_search.quantised("embedding", 256))
    return pivot_search.largest_products(vectors, "vec_id % 50 = 0", k=5)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings, and how many links each has."""
    return vector_dedup.near_duplicate_vectors(table(spark, root, "embeddings"), least=0.9)


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    docs, model = table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model")
    return piece_encoding.encode(docs, model).withColumn("decoded", piece_encoding.decode("ids", model))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of SentencePiece tokens of every document."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def licensed_texts(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan_licenses(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    docs = table(spark, root, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    pieces = written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash_dedup.near_duplicates(table(spark, root, "documents"), width=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def secrets_in_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every secret found in a document: where it lies, its value and how certain it is."""
    return secret_scan.find_secrets(table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL by the site rules and the spam patterns."""
    return url_filter.judge_urls(table(spark, root, "pages"), SITE_RULES, SPAM_GLOBS)


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of the training."""
    docs = table(spark, root, "documents")
    scorer = toxicity.train(docs, table(spark, root, "labels").where(f"not {HELD_OUT}"))
    return toxicity.score_texts(docs, scorer).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def typical_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.collocations(table(spark, root, "documents"))
