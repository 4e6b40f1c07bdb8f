"""SentencePiece encoding and decoding: neighbours in a word are joined by a table of pieces."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.memory import MOST_ENTRIES, remembered
from reelpulse.llm.piece_table import SPACE, WORD, Piece, load_pieces
from reelpulse.llm.token_counts import TrieCounter

#: Longer words are split piece by piece instead of through the lattice, whose fold takes quadratic time.
LATTICE_CHARACTERS = 48
#: Texts whose words are held at once.
TEXTS_AT_ONCE = 1_000


class WordEncoder:
    """Token ids of words, each as bytes of 32-bit integers.

    A word is a lattice whose nodes lie between characters and whose edges are
    pieces.  The vocabulary's scores rank merges, so the path that the model
    takes is the one that joins the best-ranked neighbours first, the leftmost
    of equals.  Words of one length are folded side by side, and an edge is
    looked up when the tokens that it would join become neighbours.
    """

    def __init__(self, pieces: Iterable[Piece], first_byte: int):
        pieces = list(pieces)
        self.first_byte, self.splitter = first_byte, TrieCounter(pieces)
        self.ids_of = {p.text: p.id for p in pieces}
        # Tokens are numbered: pieces first, then every character that isn't one.
        number = {p.text: i for i, p in enumerate(pieces)}
        self.ids = np.array([p.id for p in pieces], "<i4")
        self.ranks = np.append(np.unique([-p.score for p in pieces], return_inverse=True)[1], len(pieces))  # the last: no piece
        self.characters = np.arange(0x110000) + len(pieces)
        for text, i in number.items():
            if len(text) == 1:
                self.characters[ord(text)] = i
        token = lambda text: self.characters[ord(text)] if len(text) == 1 else number.get(text)
        joins = {}
        for text, i in number.items():
            for at in range(1, len(text)):
                left, right = token(text[:at]), token(text[at:])
                if left is not None and right is not None:
                    joins[int(left) * self._base + int(right)] = i
        self.neighbours = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[k] for k in self.neighbours.tolist()], np.int64)

    @property
    def _base(self) -> int:
        return len(self.characters) + len(self.ids)

    def _joins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make together; without one, the number of pieces."""
        keys = left * self._base + right
        at = np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)
        return np.where(self.neighbours[at] == keys, self.joined[at], len(self.ids))

    def _fold(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens of ``words``, which have equal lengths: places in the list, and a row of tokens for each."""
        size = len(words[0])
        tokens = self.characters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")].reshape(-1, size)
        joins, places = self._joins(tokens[:, :-1], tokens[:, 1:]), np.arange(len(words))
        while size > 1 and len(places):
            best = self.ranks[joins].argmin(axis=1)
            piece = joins[np.arange(len(places)), best]
            going = piece < len(self.ids)
            if not going.all():
                yield places[~going], tokens[~going]
                places, tokens, joins, best, piece = (x[going] for x in (places, tokens, joins, best, piece))
            rows, size = np.arange(len(places)), size - 1
            tokens[rows, best] = piece
            columns = np.arange(size)
            tokens = tokens[np.arange(size + 1) != best[:, None] + 1].reshape(len(places), size)
            joins = joins[columns != best[:, None]].reshape(len(places), size - 1)
            for first, some in ((best - 1, best > 0), (best, best < size - 1)):
                r, c = rows[some], first[some]
                joins[r, c] = self._joins(tokens[r, c], tokens[r, c + 1])
        yield places, tokens

    def _bytes(self, character: str) -> list[int]:
        return [self.first_byte + b for b in character.encode("utf-8", "surrogatepass")]

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids; characters without a piece become bytes."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, group in by_length.items():
            if length > LATTICE_CHARACTERS:
                for word in group:
                    parts = self.splitter.split(word)
                    yield word, np.array([i for x in parts for i in ([self.ids_of[x]] if x in self.ids_of else self._bytes(x))], "<i4").tobytes()
                continue
            for places, tokens in self._fold(group):
                whole = (tokens < len(self.ids)).all(axis=1)
                raw, width = self.ids[tokens[whole]].tobytes(), 4 * tokens.shape[1]
                for i, place in enumerate(places[whole].tolist()):
                    yield group[place], raw[i * width : (i + 1) * width]
                for place, row in zip(places[~whole].tolist(), tokens[~whole].tolist()):
                    ids = [i for t in row for i in ([self.ids[t]] if t < len(self.ids) else self._bytes(chr(t - len(self.ids))))]
                    yield group[place], np.array(ids, "<i4").tobytes()

    def texts(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each whole text.  Words stay known from one call to the next."""
        known = remembered("token_counts", self.splitter.version).setdefault("ids", {})
        if len(known) >= MOST_ENTRIES:
            known.clear()
        split = [WORD.findall(f" {t}".replace(" ", SPACE)) if t else [] for t in texts]
        known.update(self.encode(set().union(*split) - known.keys()))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4") for words in split]


def encode(docs: DataFrame, model_file: str, lots: int | None = None) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text of ``docs`` (doc_id, text, ...), as the model gives them.

    Texts are encoded where they are read; with ``lots`` they are first dealt
    evenly to so many tasks.  Null and empty texts have no ids, and repeated
    rows repeat.
    """
    encoder = WordEncoder(*load_pieces(model_file))

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            slices = (part.iloc[i : i + TEXTS_AT_ONCE] for i in range(0, len(part), TEXTS_AT_ONCE))
            yield pd.Series([x for some in slices for x in encoder.texts(some)], dtype=object)

    docs = docs.select("doc_id", "text")
    return (docs.repartition(lots) if lots else docs).select("doc_id", ids("text").alias("ids"))


def decode(ids: str, model_file: str) -> Column:
    """The text of a column of token ids; a null stays null."""
    pieces, first_byte = load_pieces(model_file)
    hexes = {p.id: p.text.replace(SPACE, " ").encode().hex() for p in pieces} | {first_byte + b: f"{b:02x}" for b in range(256)}
    table = F.split(F.lit(" ".join(hexes.get(i, "") for i in range(max(hexes) + 1))), " ")  # folded into one constant array
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")), "UTF-8")
    return F.substring(text, F.lit(2), F.length(text))  # without the space that encoding puts first
