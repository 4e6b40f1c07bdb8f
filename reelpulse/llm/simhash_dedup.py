"""Near-duplicate texts: 64-bit SimHash fingerprints linked by covering hash tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.components import components, spanning_links
from reelpulse.session import written

BITS = 64
ROWS_PER_TASK = 500_000


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of the shingles of ``width`` words, repeats included; 0 if the text has no word."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z changes, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text; null texts count as empty."""

    @F.pandas_udf("long")
    def of_text(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([fingerprint(t, width) for t in part], dtype="int64")

    return docs.select("doc_id", of_text("text").alias("fp"))


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks of which at least one leaves out every position where two close fingerprints differ.

    Each bit position gets a nonzero vector of ``radius + 1`` bits, and there
    is a mask for each nonzero vector v: the positions whose vector has an odd
    product with v.  Up to ``radius`` positions span less than the whole
    space, so some v is orthogonal to them all, and its mask skips them.
    """
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << i for i in range(bits) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _bucket_links(fps: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within one bucket, each fingerprint leaving when reached."""
    left = np.arange(len(fps))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= radius
            for other in left[near]:
                yield ids[at], ids[other]
            queue.extend(left[near])
            left = left[~near]


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of ``distinct`` (fp, first_id) within ``radius`` differing bits.

    Every such pair meets in some bucket.  A bucket yields fewer links than
    it has members, whatever the number of close pairs in it.
    """
    masks = covering_masks(radius)
    tasks = distinct.count() * len(masks) // ROWS_PER_TASK + 1
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    rows = distinct.select("fp", "first_id", F.explode(keys).alias("key")).select(
        "fp", "first_id", "key.*", F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task")
    )

    def link(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["table", "bits"], kind="stable")
        fps, ids = part["fp"].to_numpy().view(np.uint64), part["first_id"].to_numpy()
        table, bits = part["table"].to_numpy(), part["bits"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (bits[1:] != bits[:-1])])
        ends = np.r_[starts[1:], len(part)]
        twos = starts[ends - starts == 2]
        twos = twos[np.bitwise_count(fps[twos] ^ fps[twos + 1]) <= radius]
        found = [(ids[twos], ids[twos + 1])]
        for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            if pairs := list(_bucket_links(fps[s:e], ids[s:e], radius)):
                found.append(tuple(np.array(pairs).T))
        a, b = spanning_links(*(np.concatenate(x) for x in zip(*found)))
        return pd.DataFrame({"a": a, "b": b})

    return rows.groupBy("task").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) of every row of ``docs`` (doc_id, text, ...).

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and
    component_id is the smallest doc_id reachable by links.  Equal
    fingerprints, such as those of copies, are compared once.  Texts without
    words have fingerprint 0.  Rows with a null doc_id take part in no group
    of their own; other columns are ignored.
    """
    prints = written(fingerprints(docs, width), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).where("first_id is not null"), "distinct")
    groups = components(link_fingerprints(distinct, radius))
    of_print = distinct.join(groups, distinct.first_id == groups.node, "left").select(
        "fp", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(of_print, "fp", "left").select("doc_id", "fp", "component_id")
