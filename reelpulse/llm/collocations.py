"""Word pairs and longer phrases that stand together more often than chance explains.

Phrases are counted by weighted acyclic automata.  A task sorts the phrases of
its texts and builds an automaton from them step by step: each phrase shares
the states of its longest common prefix with the phrase before and adds only the
rest.  The automata are cut at the same phrases everywhere, so that the parts of
one prefix range can be united, with their weights summed, by one task that
needs no other range.  The count of a phrase is the weight below its last state.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelpulse.session import written

#: Words in the longest phrase.
LONGEST = 5
#: Words that a task sorts at once, and that a prefix range holds, about.  Below 2**21, so that three fit into a sort key.
SHARD_WORDS = 1_500_000
RANGE_WORDS = 1_000_000
#: Texts from which the ranges' bounds are chosen: so many, or one in a thousand.
SAMPLE_TEXTS = 2_500
#: Marks that end a piece of text, and white space that separates words within one.
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b"\t"
CLEAN = bytes.maketrans(PIECE_ENDS + SPACES, b"\n" * len(PIECE_ENDS) + b" ")


def _words(text: bytes) -> list[bytes]:
    """Lower-case words with a line feed between pieces, and empty words between repeated spaces."""
    return text.lower().translate(CLEAN).replace(b"\n", b" \n ").split(b" ")


def _vocabulary() -> dict[bytes, int]:
    """Numbers new words from 1; piece ends are 0 and empty words -1."""
    words = defaultdict(count(1).__next__)
    words.update({b"": -1, b"\n": 0})
    return words


@dataclass
class CountTransducer:
    """Phrases with their weights: sorted rows of word numbers, 0 after the end, and the words in order from number 1."""

    words: list[bytes]
    phrases: np.ndarray  # (phrases, LONGEST)
    weights: np.ndarray

    @classmethod
    def build(cls, words: list[bytes], phrases: np.ndarray, weights: np.ndarray | None) -> CountTransducer:
        """From phrases in any order; equal ones become one, with the sum of their weights (1 each by default)."""
        if len(words) < 2**21 - 1:
            wide = phrases.astype(np.int64)
            keys = [(wide[:, 0] << 42) | (wide[:, 1] << 21) | wide[:, 2], (wide[:, 3] << 21) | wide[:, 4]]
        else:
            keys = [*phrases.T]
        order = np.lexsort(keys[::-1])
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
        starts = np.flatnonzero(new)
        sums = np.diff(np.r_[starts, len(order)]) if weights is None else np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]
        return cls(words, phrases[order[starts]], sums)

    @classmethod
    def of_texts(cls, vocabulary: dict[bytes, int], texts: list[np.ndarray]) -> CountTransducer:
        """The phrase that begins at each word of the texts: LONGEST words, or fewer at the end of a piece."""
        known = [w for w, i in vocabulary.items() if i > 0]
        words = sorted(known)
        place = np.zeros(len(known) + 1, np.int32)
        place[[vocabulary[w] for w in words]] = np.arange(1, len(words) + 1)
        line = np.concatenate([x for text in texts for x in (place[text], np.zeros(1, np.int32))] + [np.zeros(LONGEST, np.int32)])
        starts = np.flatnonzero(line)
        phrases = np.zeros((len(starts), LONGEST), np.int32)
        phrases[:, 0] = line[starts]
        for i in range(1, LONGEST):
            phrases[:, i] = np.where(phrases[:, i - 1] > 0, line[starts + i], 0)
        return cls.build(words, phrases, None)

    def _place(self, bound: tuple[bytes, ...]) -> int:
        """Number of phrases before ``bound``."""
        low, high = 0, len(self.phrases)
        for i, word in enumerate(bound):
            number = bisect_left(self.words, word) + 1
            column = self.phrases[low:high, i]
            low, high = low + int(np.searchsorted(column, number)), low + int(np.searchsorted(column, number, "right"))
            if number > len(self.words) or self.words[number - 1] != word:
                return low
        return low

    def cut(self, bounds: list[tuple[bytes, ...]]) -> Iterator[tuple[int, CountTransducer]]:
        """The non-empty part of each prefix range between sorted ``bounds``."""
        places = [0, *map(self._place, bounds), len(self.phrases)]
        for i, (low, high) in enumerate(zip(places, places[1:])):
            if low < high:
                used, phrases = np.unique(np.concatenate([[0], self.phrases[low:high].ravel()]), return_inverse=True)
                yield i, CountTransducer([self.words[w - 1] for w in used[1:]], phrases[1:].reshape(-1, LONGEST), self.weights[low:high])

    def packed(self) -> dict[str, object]:
        """The states that each phrase adds to those it shares with the phrase before."""
        same = np.zeros(self.phrases.shape, bool)
        same[1:] = np.logical_and.accumulate(self.phrases[1:] == self.phrases[:-1], axis=1)
        small = [np.min_scalar_type(max(len(self.words), 1)), np.min_scalar_type(self.weights.max())]
        return {
            "words": b"\n".join(self.words),
            "shared": same.sum(1, dtype=np.uint8).tobytes(),
            "states": self.phrases[~same].astype(small[0]).tobytes(),
            "weights": self.weights.astype(small[1]).tobytes(),
            "kinds": " ".join(x.str for x in small),
        }

    @classmethod
    def unpacked(cls, row: dict[str, object]) -> CountTransducer:
        kinds = row["kinds"].split()
        weights = np.frombuffer(row["weights"], kinds[1]).astype(np.int64)
        new = np.frombuffer(row["shared"], np.uint8)[:, None] <= np.arange(LONGEST)
        phrases = np.zeros(new.shape, np.int32)
        phrases[new] = np.frombuffer(row["states"], kinds[0])
        at = np.maximum.accumulate(np.where(new, np.arange(len(new))[:, None], 0), axis=0)
        return cls(row["words"].split(b"\n"), np.take_along_axis(phrases, at, 0), weights)

    @classmethod
    def union(cls, parts: list[CountTransducer]) -> CountTransducer:
        """All phrases of ``parts``, with summed weights."""
        words = sorted({w for p in parts for w in p.words})
        number = dict(zip(words, range(1, len(words) + 1)))
        phrases = [np.r_[0, np.fromiter(map(number.__getitem__, p.words), np.int32, len(p.words))].astype(np.int32)[p.phrases] for p in parts]
        return cls.build(words, np.concatenate(phrases), np.concatenate([p.weights for p in parts]))

    def counts(self, least: int) -> Iterator[tuple[str, int]]:
        """Phrases of 1 to LONGEST words that occur ``least`` times or more, and any that neighbouring ranges may hold too.

        Those are the prefixes of the first and the last phrase.  The empty phrase has the number of all words.
        """
        yield "", int(self.weights.sum())
        new = np.zeros(len(self.phrases), bool)
        new[0] = True
        for i in range(LONGEST):
            new[1:] |= self.phrases[1:, i] != self.phrases[:-1, i]
            starts = np.flatnonzero(new)
            sums = np.add.reduceat(self.weights, starts)
            kept = sums >= least
            kept[[0, -1]] = True
            for start, n in zip(starts[kept].tolist(), sums[kept].tolist()):
                if self.phrases[start, i]:
                    yield b" ".join(self.words[w - 1] for w in self.phrases[start, : i + 1]).decode(), n


def _range_bounds(texts: DataFrame) -> dict[str, list[tuple[bytes, ...]]]:
    """Per language the phrases that cut its phrases into ranges of about RANGE_WORDS, from a sample of texts."""
    total = texts.count()
    share = min(1.0, max(SAMPLE_TEXTS / max(total, 1), 0.001))
    each = max(1, int(20 * SAMPLE_TEXTS / max(share * total, 1)))

    @F.pandas_udf("words long, phrases array<array<binary>>")
    def drawn(part: pd.Series) -> pd.DataFrame:
        rng, out = np.random.default_rng(0), []
        for text in part:
            words = [w for w in _words(text) if w]
            starts = [i for i in rng.integers(0, max(len(words), 1), each).tolist() if i < len(words) and words[i] != b"\n"]
            phrases = [words[i : i + LONGEST] for i in starts]
            out.append((len(words), [p[: p.index(b"\n")] if b"\n" in p else p for p in phrases]))
        return pd.DataFrame(out, columns=["words", "phrases"])

    sample = texts.sample(share, seed=1).select("lang", drawn("text").alias("d")).select("lang", "d.*").toPandas()
    bounds = {}
    for lang, part in sample.groupby("lang"):
        phrases = sorted((tuple(map(bytes, p)) for ps in part["phrases"] for p in ps), key=lambda p: p)
        ranges = int(part["words"].sum() / share / RANGE_WORDS) + 1
        bounds[lang] = sorted({phrases[i * len(phrases) // ranges] for i in range(1, ranges)} if phrases else [])
    return bounds


PACKED = "lang string, part int, words binary, shared binary, states binary, weights binary, kinds string"


def _in_shards(words: list[bytes]) -> Iterator[list[bytes]]:
    """``words`` cut at piece ends into lists that one automaton can take."""
    start = 0
    while len(words) - start > SHARD_WORDS:
        try:
            end = words.index(b"\n", start + SHARD_WORDS // 2)
        except ValueError:
            break
        yield words[start:end]
        start = end
    yield words[start:]


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n): phrases of up to LONGEST words that occur ``least`` times or more, space-joined, and per language all words as ''.

    ``texts`` has (lang, text), the text as binary and nothing null.
    """
    bounds, schema = _range_bounds(texts), to_arrow_schema(T.StructType.fromDDL(PACKED))

    def automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}

        def finished() -> Iterator[pa.RecordBatch]:
            for lang, (vocabulary, lines) in held.items():
                for part, piece in CountTransducer.of_texts(vocabulary, lines).cut(bounds.get(lang, [])):
                    yield pa.RecordBatch.from_pylist([{"lang": lang, "part": part} | piece.packed()], schema)
            held.clear()

        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for words in _in_shards(_words(text.as_py())):
                    vocabulary, lines = held.setdefault(lang, (_vocabulary(), []))
                    line = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
                    lines.append(line[line >= 0])
                    size += len(words)
                    if size >= SHARD_WORDS:
                        yield from finished()
                        size = 0
        yield from finished()

    def united(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        whole = CountTransducer.union([CountTransducer.unpacked(r) for r in rows.to_dict("records")])
        return pd.DataFrame(whole.counts(least), columns=["phrase", "n"]).assign(lang=key[0])

    parts = texts.select("lang", "text").mapInArrow(automata, PACKED)
    counted = parts.groupBy("lang", "part").applyInPandas(united, "phrase string, n long, lang string")
    total = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 100, most: int = 2_000, covered: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language whose words attract each other most.

    ``docs`` has (text, lang, ...).  A-Z count as lower-case; phrases of 2 to
    LONGEST words don't cross punctuation or line ends.  Those that occur
    ``least`` times or more (``a``) are cut in two at every word.  With ``l`` and ``r``
    the counts of both parts and ``n`` the words of the language, the weakest cut
    gives the score ``floor(1000 a n / (l r))``, of equal ones the first.  A phrase
    within a longer one that occurs at least ``covered`` percent as often is left
    out.  The first ``most`` of each language are returned, by score, then ``a``, then the phrase.

    Null texts are empty, a null language is ``und``, repeated rows count again
    and other columns are ignored.  An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    counts = written(phrase_counts(texts.where("text is not null"), least), "phrase_counts")
    words = F.size(F.split("phrase", " "))
    phrases = counts.where(F.col("phrase").contains(" ")).withColumn("words", words).withColumnRenamed("n", "a")
    # A longer phrase that covers this one has a part, one word longer than this, that covers it too.
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
    covering = phrases.where("words > 2").select("lang", "a", shorter.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    uncovered = phrases.join(covering, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a").drop("longer")
    cuts = uncovered.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    # Looking both parts up composes the counts with themselves.
    for part, count_name in [("first", "l"), ("rest", "r")]:
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count_name)), ["lang", part])
    cuts = cuts.join(counts.where("phrase = ''").select("lang", "n"), "lang")
    score = F.expr("(cast(a as decimal(20, 0)) * 1000 * n) div (cast(l as decimal(20, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "n", "cut.*")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))  # so that no task ranks all phrases of a language
    leading = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
