"""URL allow and block lists as one bit-parallel automaton over all patterns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """Shift-And simulation of many globs at once over batches of texts.

    In a glob ``*`` stands for any characters but ``/`` and ``**`` for any at
    all; a glob has to match the whole text.  State 0 of a glob is its start,
    and state j means that j plain characters were matched.  A wildcard after
    character j lets state j stay as it is.  All states lie side by side in as
    many 64-bit words as they need, and a shift carries bits between words.
    """

    def __init__(self, globs: Sequence[str]):
        plain = [re.sub(r"\*+", "", g).encode() for g in globs]
        size = sum(len(p) + 1 for p in plain)
        self.words = -(-size // WORD_BITS) or 1
        step = np.zeros((256, self.words), np.uint64)  # states that a byte moves into
        stay = np.zeros((256, self.words), np.uint64)  # states that a byte leaves in place
        self.start = np.zeros(self.words, np.uint64)
        self.ends, at = [], 0

        def put(table: np.ndarray, state: int) -> None:
            table[..., state // WORD_BITS] |= np.uint64(1 << state % WORD_BITS)

        for glob in globs:
            put(self.start, at)
            for part in re.findall(r"\*+|[^*]+", glob):
                if part[0] == "*":
                    put(stay, at)
                    if part == "*":
                        stay[ord("/"), at // WORD_BITS] &= ~np.uint64(1 << at % WORD_BITS)
                else:
                    for byte in part.encode():
                        at += 1
                        put(step[byte], at)
            self.ends.append(at)
            at += 1
        self.step, self.stay = step, stay

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Whether each text (rows) is matched by each glob (columns)."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = np.r_[0, np.cumsum(lengths)][:-1][order]
        data, lengths = np.frombuffer(b"".join(texts), np.uint8), lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        live = len(texts)
        for i in range(int(lengths[0]) if len(texts) else 0):
            while lengths[live - 1] <= i:  # texts that have ended keep their state
                live -= 1
            byte = data[starts[:live] + i]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD_BITS - 1)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        out = np.zeros((len(texts), len(self.ends)), bool)
        for k, end in enumerate(self.ends):
            out[order, k] = (state[:, end // WORD_BITS] >> np.uint64(end % WORD_BITS)) & np.uint64(1)
        return out


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-cased host and the path of a URL; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    cut = re.search(r"[/?#]", rest)
    host, rest = (rest, "") if cut is None else (rest[: cut.start()], rest[cut.start() :])
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), re.split(r"[?#]", rest, maxsplit=1)[0]


def judge_urls(pages: DataFrame, rules: Sequence[Rule], block_globs: Sequence[str] = ()) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, ...).

    The longest fitting rule decides; rule names have to be unique.  Without
    one, the URL is blocked if any of ``block_globs`` matches its host and
    path, written as ``.host/path`` (``.host/`` without a path), and allowed
    otherwise.  A null URL, or
    one without ``://``, has an empty host and path; no rule fits it, and it is
    allowed.  Each row is judged by itself, so repeated rows repeat.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([*(r.glob for r in ranked), *block_globs])

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in urls:
            split = [host_and_path(u) for u in part]
            hits = automaton.matches([f".{h}{p}".encode() if h else b"" for h, p in split])
            if bare := [i for i, (h, p) in enumerate(split) if h and not p]:
                hits[bare, len(ranked) :] = automaton.matches([f".{split[i][0]}/".encode() for i in bare])[:, len(ranked) :]
            ruled, blocked = hits[:, : len(ranked)], hits[:, len(ranked) :].any(axis=1)
            first = np.where(ruled.any(axis=1), ruled.argmax(axis=1) if ranked else 0, -1)
            yield pd.DataFrame(
                {
                    "host": [h for h, _ in split],
                    "path": [p for _, p in split],
                    "rule": pd.Series([ranked[k].name if k >= 0 else None for k in first], dtype=object),
                    "verdict": [ranked[k].verdict if k >= 0 else "block" if b else "allow" for k, b in zip(first, blocked)],
                }
            )

    return pages.select("page_id", judge("url").alias("judged")).select("page_id", "judged.*")
