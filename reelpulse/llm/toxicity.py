"""Toxic texts, found by which of two dictionaries compresses them better."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.session import written

WORD = re.compile(r"[^\W\d_]+")
#: Words of a window; the next one starts with the last word of this one.
WINDOW_WORDS = 3
#: Words that are compressed together, and bytes that stand for each.
PIECE_WORDS, CODE_BYTES = 4096, 12
#: Size in bytes of the dictionary of ordinary text.
ORDINARY_BYTES = 60_000
#: Words of the longest passage.
PASSAGE_WORDS = 3
#: A toxic passage is in so many toxic texts at least, in one of so many, and so many times as frequent there as in ordinary ones.
LEAST_TEXTS, RARITY, LEANING = 4, 200, 20


@lru_cache(100_000)
def _code(word: str) -> bytes:
    return hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=CODE_BYTES).digest()


def _bytes(words: list[str]) -> bytes:
    """A code of equal length for each word, so that only whole words match, whatever letters they share with others."""
    return b"".join(map(_code, words))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def windows_of(text: str | None) -> Iterator[list[str]]:
    """Overlapping windows over the whole text; none for a text without words."""
    words = words_of(text)
    for start in range(0, max(len(words) - 1, min(len(words), 1)), WINDOW_WORDS - 1):
        yield words[start : start + WINDOW_WORDS]


def _trained(samples: list[bytes], size: int) -> bytes:
    """What zstandard's trainer makes of ``samples``; if they are too few for it, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Its window holds a whole piece and the dictionary."""
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            3, window_log=(len(dictionary) + (PIECE_WORDS + PASSAGE_WORDS) * CODE_BYTES).bit_length(), write_content_size=0, write_checksum=0, write_dict_id=0
        ),
    )


@dataclass
class CompressionScorer:
    """Scores a text by the bytes that it gets shorter once toxic passages are added to a dictionary of ordinary text."""

    ordinary: bytes
    toxic: bytes
    threshold: float = 30.0
    _compressors: tuple | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def strongest(self, text: str | None) -> float:
        """The most bytes that the toxic passages save in a piece of the text; 0 for a text without words.

        Most texts are a single piece.  All pieces of a long one are compressed; they overlap, so that no passage is cut.
        """
        if not self.toxic:
            return 0.0
        if self._compressors is None:
            self._compressors = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)
        before, after = self._compressors
        words = words_of(text)
        pieces = [_bytes(words[i : i + PIECE_WORDS + PASSAGE_WORDS - 1]) for i in range(0, len(words), PIECE_WORDS)]
        return float(max((len(before.compress(p)) - len(after.compress(p)) for p in pieces), default=0))

    def score(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp((self.threshold - strongest) / 8))


def _runs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Start and end of every run of up to ``PASSAGE_WORDS`` words."""
    return ((i, j) for i in range(len(words)) for j in range(i + 1, min(i + PASSAGE_WORDS, len(words)) + 1))


def _passages(text: str | None) -> dict[str, int]:
    """Every passage of a text, with a hash of the words around its first place.

    Texts that were copied from each other with small changes have most of their passages
    between the same words, which tells them from texts that chose a passage by themselves.
    """
    words, found = ["", *words_of(text), ""], {}
    for i, j in _runs(words[1:-1]):
        passage = " ".join(words[i + 1 : j + 1])
        if passage not in found:
            found[passage] = zlib.crc32(f"{words[i]} {words[j + 1]}".encode("utf-8", "replace"))
    return found


def _is_telling(inside, outside, share: float, least: float = LEAST_TEXTS):
    """Whether a passage in so many toxic and ordinary texts marks toxic ones; ``share`` is toxic texts for each ordinary one."""
    return (inside >= max(LEAST_TEXTS, least)) & (inside >= LEANING * share * (outside + 0.5))


def _scorer(passages: Iterable[str], ordinary: list[str]) -> CompressionScorer:
    """Dictionaries of ``ordinary`` windows and toxic ``passages``, without passages that hold a shorter one."""
    chosen: set[str] = set()
    for passage in sorted(passages, key=lambda p: (p.count(" "), p)):
        words = passage.split()
        if not any(" ".join(words[i:j]) in chosen for i, j in _runs(words)):
            chosen.add(passage)
    if not chosen or not ordinary:
        return CompressionScorer(b"", b"")
    base = _trained([_bytes(w.split()) for w in ordinary], ORDINARY_BYTES)
    return CompressionScorer(base, b"".join(_bytes(p.split()) for p in sorted(chosen)))


def fit(toxic: list[str], ordinary: list[str]) -> CompressionScorer:
    """A scorer for the passages that recur in windows of toxic texts and hardly in those of ordinary ones."""
    inside, outside = (Counter(p for p, _ in {x for w in windows for x in _passages(w).items()}) for windows in (toxic, ordinary))
    share = len(toxic) / max(len(ordinary), 1)
    return _scorer([p for p, n in inside.items() if _is_telling(n, outside[p], share)], ordinary)


def _threshold(strongest: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The cut that keeps ordinary texts below it, then catches most toxic ones; the middle of equal cuts.

    An ordinary text above the cut weighs ten times a missed toxic one, since
    labels mark some texts toxic for reasons that no passage shows.
    """
    cuts = np.arange(1, 64) - 0.5
    above = lambda label, cut: texts[(toxic == label) & (strongest >= cut)].sum() / texts[toxic == label].sum()
    gain = np.array([above(1, c) - 10 * above(0, c) for c in cuts])
    best = np.flatnonzero(gain >= gain.max() - 1e-9)
    return float(cuts[best[: np.argmax(np.r_[np.diff(best) > 1, True]) + 1]].mean())


def _telling_passages(sample: DataFrame) -> list[str]:
    """Passages that recur in toxic texts of ``sample`` and hardly in ordinary ones; copies, also changed ones, count once."""
    count = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(count) < 2:
        return []

    @F.pandas_udf("array<string>")
    def passages(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [f"{around:08x}{passage}" for passage, around in _passages(t).items()])

    placed = sample.select("toxic", F.explode(passages("text")).alias("placed")).distinct()
    held = placed.groupBy(F.substring("placed", 9, 2**31 - 1).alias("passage")).agg(F.sum("toxic").alias("inside"), F.sum(1 - F.col("toxic")).alias("outside"))
    telling = held.where(_is_telling(F.col("inside"), F.col("outside"), count[1] / count[0], count[1] / RARITY))
    return [r.passage for r in telling.select("passage").collect()]


def _ordinary_windows(sample: DataFrame, most: int) -> list[str]:
    """At most ``most`` different windows of ordinary texts, chosen by hash."""
    ordinary = sample.where("toxic = 0")
    length = ordinary.agg(F.sum(F.length("text"))).first()[0] or 0
    below = min(1.0, 2 * most / max(length / 16, 1)) * 2**32  # a window takes about 16 characters

    @F.pandas_udf("array<string>")
    def drawn(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w for w in map(" ".join, windows_of(t)) if zlib.crc32(w.encode("utf-8", "replace")) < below])

    windows = ordinary.select(F.explode(drawn("text")).alias("window")).distinct()
    return [r.window for r in windows.orderBy(F.xxhash64("window"), "window").limit(most).collect()]


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000, sample_windows: int = 60_000) -> CompressionScorer:
    """Fit dictionaries and threshold on labelled texts.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, toxic).  Of each label at
    most about ``sample_rows`` texts are used, and for the dictionary of ordinary text
    ``sample_windows`` of their windows, chosen by a hash.  Rows with a null label are left out.  Without texts
    of both labels the scorer finds nothing toxic.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return CompressionScorer(b"", b"")
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_rows / n))])
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("toxic")] * 1_000_000)
    sample = written(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled_texts")
    scorer = _scorer(_telling_passages(sample), _ordinary_windows(sample, sample_windows))
    savings = sample.select("doc_id", "toxic", strongest_saving(scorer)("text").alias("strongest")).distinct()
    found = savings.groupBy("toxic", "strongest").agg(F.count("*").alias("texts")).toPandas()
    if scorer.toxic and found["toxic"].nunique() == 2:
        scorer.threshold = _threshold(*(found[c].to_numpy() for c in ("strongest", "toxic", "texts")))
    return scorer


def strongest_saving(scorer: CompressionScorer):
    @F.pandas_udf("double")
    def strongest(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(scorer.strongest).astype("float64")

    return strongest


def toxicity_score(scorer: CompressionScorer):
    """A function from a text column to its score, 0 to 1; texts at 0.5 or more count as toxic."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(scorer.score(np.array([scorer.strongest(t) for t in part], dtype=float)))

    return score


def score_texts(docs: DataFrame, scorer: CompressionScorer) -> DataFrame:
    """(doc_id, score) of every whole text of ``docs`` (doc_id, text, ...).

    Null texts and texts without words get the lowest score.  Each row is
    scored by itself, so repeated rows and other columns change nothing.
    """
    return docs.select("doc_id", toxicity_score(scorer)("text").alias("score"))
