"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.memory import MOST_ENTRIES, remembered

#: Marks that end a word and are a token of their own after a letter.
MARKS = ".,;:!?"
#: Characters that str.split() takes as white space but the tokenizer as text.
NOT_WHITE_SPACE = "\x1c\x1d\x1e\x1f"


class WordTokenizer:
    """Token ids of whole texts by a byte-pair tokenizer for lower-case words, which drops white space.

    Each different word is encoded once and remembered, which gives the same
    ids as encoding the text in one go.
    """

    def __init__(self, path: str):
        self.path, self._tokenizer = path, None

    def __getstate__(self):
        return {"path": self.path, "_tokenizer": None}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str], known: dict[str, bytes]) -> None:
        """Add the ids of ``words``; those of plain letters come straight from the merges."""
        merges, other = self._tokenizer.model, []
        for word in words:
            end = self._marks.get(word[-1])
            letters = word[:-1] if end else word
            if letters.isascii() and letters.isalpha():
                known[word] = array("I", [t.id for t in merges.tokenize(letters.lower())]).tobytes() + (end or b"")
            else:
                other.append(word)
        known.update(zip(other, self._encode(other)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if self._tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_file(self.path)
            self._marks = dict(zip(MARKS, self._encode([*MARKS])))
        known = remembered("word_ids", self.path)
        for text in texts:
            if any(c in text for c in NOT_WHITE_SPACE):
                yield self._encode([text])[0]
                continue
            words = text.split()
            if new := [w for w in {*words} if w not in known]:
                if len(known) >= MOST_ENTRIES:
                    known.clear()
                    new = [*{*words}]
                self._learn(new, known)
            yield b"".join(map(known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and an end id, cut only if longer than ``longest``.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty text
    is one piece with just the end id.
    """
    tokenizer, end = WordTokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("array<binary>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            encoded = (ids + end for ids in tokenizer.encode([t or "" for t in part]))
            yield pd.Series([[x[i : i + 4 * longest] for i in range(0, len(x), 4 * longest)] for x in encoded])

    return docs.select("doc_id", F.posexplode(pieces("text")).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * longest).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def sum_of_squares_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length, longest first, each where the sum of squares becomes smallest.

    The sum runs over the residual gaps 1 to ``capacity`` - 1 and squares the
    number of open bins with that gap.  A bin is opened only if no open one
    has room.  Of equally good gaps the smallest is taken.
    """
    gaps = np.zeros(capacity + 1, np.int64)  # open bins per gap
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        change = gaps[: capacity - size + 1] - gaps[size:]  # half of what the sum of squares gains, less 1
        change[0] = -gaps[size]  # a full bin has no gap: its square leaves the sum
        fits = np.flatnonzero(gaps[size:])
        if len(fits):
            gap = int(fits[change[fits].argmin()]) + size
            bins[i] = open_bins[gap].pop()
            gaps[gap] -= 1
        else:
            gap, bins[i], n = capacity, n, n + 1
        offsets[i] = capacity - gap
        if rest := gap - size:
            open_bins[rest].append(int(bins[i]))
            gaps[rest] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, lot_pieces: int = 20_000) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset: as few full sequences as possible.

    ``pieces`` should be a stored table, as it is read twice.  They are dealt at
    random, copies of a row too, into lots of about ``lot_pieces``, each packed by
    itself in one task; that many leave only a lot's last sequences partly
    filled, however many lots there are.  Lengths must be 1 to ``capacity``.
    Repeated rows are packed each; an empty table gives an empty result.
    """

    lots = pieces.count() // lot_pieces + 1

    def fit(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        bins, offsets = sum_of_squares_fit(lot["length"].to_numpy(), capacity)
        return lot.assign(sequence_id=bins * lots + lot["lot"], offset=offsets).drop(columns="lot")

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema] + ["sequence_id long", "offset long"])
    lot = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(lots))
    return pieces.withColumn("lot", lot).groupBy("lot").applyInPandas(fit, schema)
