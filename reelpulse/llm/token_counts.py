"""Token counts of texts, computed on a trie of their distinct words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.memory import MOST_ENTRIES, remembered
from reelpulse.llm.piece_table import SPACE, WORD, Piece, load_pieces

#: Texts whose words are held at once.
TEXTS_AT_ONCE = 1_000


class TrieCounter:
    """Counts the tokens of words by dynamic programming over the prefixes they share.

    The state of a prefix is its number of tokens and the last of them, and
    follows from the states of shorter prefixes: a piece may end the prefix if
    the merges of the vocabulary leave it and the token before it apart.  For
    each prefix exactly one piece does.  Words are taken in sorted order, which
    walks their trie depth first, so a shared prefix is computed once.
    """

    def __init__(self, pieces: Iterable[Piece]):
        self.scores = {p.text: p.score for p in pieces}
        self.reach: dict[str, int] = {}  # length of the longest piece by its last two characters
        for text in self.scores:
            self.reach[text[-2:]] = max(len(text), self.reach.get(text[-2:], 1))
        self._attach(hash(frozenset(self.scores.items())))

    def _attach(self, version: int) -> None:
        self.version = version
        tables = remembered("token_counts", version)
        self.apart: dict[tuple[str, str], bool] = tables.setdefault("apart", {})
        self.counts: dict[str, int] = tables.setdefault("counts", {})

    def __getstate__(self):
        return {"scores": self.scores, "reach": self.reach, "version": self.version}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._attach(self.version)

    def merged(self, text: str) -> list[str]:
        """``text`` after always joining the neighbours whose joint piece scores best, the first of equals."""
        parts = list(text)
        while True:
            joined = [(-self.scores[x], i) for i, x in enumerate(map(str.__add__, parts, parts[1:])) if x in self.scores]
            if not joined:
                return parts
            i = min(joined)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        if len(self.apart) >= MOST_ENTRIES:
            self.apart.clear()
        stay = self.apart[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return stay

    def _extend(self, word: str, end: int, states: list[tuple[int, str]]) -> tuple[int, str]:
        scores, apart = self.scores, self.apart
        for start in range(max(0, end - self.reach.get(word[max(0, end - 2) : end], 1)), end):
            piece = word[start:end]
            if piece in scores:
                count, last = states[start]
                known = apart.get((last, piece))
                if self._stay_apart(last, piece) if known is None else known:
                    return count + 1, piece
        return states[end - 1][0] + len(word[end - 1].encode("utf-8", "surrogatepass")), ""  # no piece: its bytes, which merge with nothing

    def split(self, word: str) -> list[str]:
        """The tokens of one word as texts; a character without a piece is its own."""
        states, parts = [(0, "")], []
        for end in range(1, len(word) + 1):
            states.append(self._extend(word, end, states))
        end = len(word)
        while end:
            parts.append(word[end - (len(states[end][1]) or 1) : end])
            end -= len(parts[-1])
        return parts[::-1]

    def count(self, words: Iterable[str]) -> None:
        """Add the token counts of ``words`` to ``counts``."""
        before, states = "", [(0, "")]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                states.append(self._extend(word, end, states))
            self.counts[word] = states[-1][0]
            before = word

    def totals(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each whole text."""
        split = [WORD.findall(f" {t}".replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.counts) >= MOST_ENTRIES:
            self.counts.clear()
        self.count(set().union(*split) - self.counts.keys())
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens): how many tokens the SentencePiece model makes of every whole text.

    Null and empty texts have none.  Each row is counted by itself, so repeated
    rows repeat, and other columns are ignored.
    """
    counter = TrieCounter(load_pieces(model_file)[0])

    @F.pandas_udf("long")
    def total(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            slices = (part.iloc[i : i + TEXTS_AT_ONCE] for i in range(0, len(part), TEXTS_AT_ONCE))
            yield pd.Series([n for texts in slices for n in counter.totals(texts)], dtype="int64")

    return docs.select("doc_id", total("text").alias("n_tokens"))
