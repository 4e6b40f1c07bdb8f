"""From a folder of raw documents to packed training sequences.

The stages drop toxic documents, keep one of each group of near-duplicates,
replace secrets in what is left and pack its tokens into sequences.  Each is a
function of (spark, docs, root), where ``docs`` is what the stage before kept;
all but the last return the columns of ``docs``.  Write a stage's result before
you start the next one, which removes the tables that it was made from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import packing, secret_scan, simhash_dedup, toxicity
from reelpulse.llm.memory import take_small_batches
from reelpulse.llm.queries import SEQUENCE_TOKENS, table, tokenizer_file
from reelpulse.session import work_path, written
from reelpulse.sources.documents import delete


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without toxic texts, as learned from the labelled ones among them.  Rows without a text stay."""
    _begin_stage(spark, docs)
    scorer = toxicity.train(docs, table(spark, root, "labels"))
    return docs.where(toxicity.toxicity_score(scorer)("text") < 0.5)


#: Tables that the stage before has stored for itself.
_stored: list[str] = []


def _begin_stage(spark: SparkSession, docs: DataFrame) -> None:
    """Remove what earlier stages of this run have stored for themselves, unless ``docs`` still reads it."""
    take_small_batches(spark)
    read = docs.inputFiles() if _stored else []
    for path in [p for p in _stored if not any(p in f for f in read)]:
        delete(spark, path)
        _stored.remove(path)


def _store(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table that lasts until the next stage begins."""
    path = work_path(rows.sparkSession, name)
    _stored.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """(row_id, text, doc): every row under an id of its own, its text and its other columns, written so that ids stay."""
    other = F.struct(*[c for c in docs.columns if c != "text"])
    return _store(docs.select(F.monotonically_increasing_id().alias("row_id"), "text", other.alias("doc")), "rows")


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`with_row_ids` put away."""
    return rows.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest doc_id, and of its copies the first.

    Rows without a doc_id are kept only if no other row of their group has one.
    Null and empty texts form a group like any other.
    """
    _begin_stage(spark, docs)
    rows = with_row_ids(docs)
    groups = simhash_dedup.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), width=4, radius=4)
    ids = rows.select("row_id", F.col("doc.doc_id").alias("doc_id"))
    members = groups.select(F.col("doc_id").alias("row_id"), "component_id").join(ids, "row_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_id")
    return unpacked(rows.join(kept, "row_id", "left_semi"), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with a mark in place of each secret, and n_chars to match.  Rows without a text stay as they are."""
    _begin_stage(spark, docs)
    rows = with_row_ids(docs).withColumnRenamed("row_id", "doc_id")
    clean = unpacked(secret_scan.redact(rows, secret_scan.find_secrets(rows)), docs.columns)
    if "n_chars" not in docs.columns:
        return clean
    kind = docs.schema["n_chars"].dataType
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all of ``docs``, each piece with its place in a training sequence.

    Only lengths go through the packing; the ids, most of the data, are joined
    to the places found.  A null or empty text is one piece with just the end id.
    """
    _begin_stage(spark, docs)
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    pieces = _store(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)
    return pieces.join(places.select("row", "sequence_id", "offset"), "row").drop("row")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``, each written before the next reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
