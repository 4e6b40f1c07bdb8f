"""Collocations against counts of every phrase of small made-up texts."""

import random
import re
from collections import Counter, defaultdict

from reelpulse.llm import collocations as module
from reelpulse.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n int, phrase string"  # with names that the operator uses itself


def expected(rows, least, most):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        kept, n = {p: a for p, a in f.items() if a >= least and len(p) > 1}, words[lang]
        inside = Counter()
        for p, a in kept.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        ranked = []
        for p, a in kept.items():
            if inside[p] < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(7)
    words = ["Der", "die", "été", "x", "Y", "\x1c", "10", "日本", "zu", "A-b", " ", "a\x01"]
    fixed = "once upon a time there was a fox"
    out = [(None, "en"), ("", "en"), (" \t. ,\n", "en"), (fixed, None), ("word " * 900, "de"), ("x" * 5000, "")]
    for _ in range(400):
        marks = rng.choices([" ", "  ", "\t", ". ", ",", "\n", "\r\n"], [20, 1, 1, 2, 1, 1, 1], k=30)
        text = "".join(rng.choice(words[: rng.choice([3, 12])]) + m for m in marks) + (fixed if rng.random() < 0.3 else "")
        out.append((text, rng.choice(["en", "en", "de", None])))
    return out


def test_equals_counts_of_every_phrase(spark, monkeypatch):
    rows = made_up_texts()
    table = spark.createDataFrame([(i, *r, 1, "p") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    for limits in [{}, {"SHARD_WORDS": 700, "RANGE_WORDS": 300}]:
        for name, value in limits.items():
            monkeypatch.setattr(module, name, value)
        found = sorted(tuple(r) for r in collocations(table, least=12, most=60).collect())
        assert found == expected(rows, 12, 60) and len(found) > 60


def test_texts_without_phrases(spark):
    for rows in ([], [(1, None, None, 1, "p")], [(1, " , ", "en", 1, "p")]):
        assert collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_packed_automata_are_the_same(spark):
    words, texts = module._vocabulary(), []
    for text, _ in made_up_texts():
        line = [words[w] for w in module._words((text or "").encode())]
        texts.append(module.np.array([i for i in line if i >= 0], "int32"))
    whole = module.CountTransducer.of_texts(words, texts)
    parts = [module.CountTransducer.unpacked(p.packed()) for _, p in whole.cut([(b"der", b"die"), (b"nowhere",), (b"x",)])]
    again = module.CountTransducer.union(parts)
    assert len(parts) == 4 and dict(again.counts(1)) == dict(whole.counts(1))
