"""Licence notices in texts: fixed phrases, and templates found by an exact set-similarity join."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.session import written

#: A word is a run of digits, ASCII letters and any characters beyond ASCII.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices by label, of at most BLOCK_WORDS words.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this"),
    ("mit", "released under the mit license"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
]
BLOCK_WORDS = 32


def ascii_lower(column: Column) -> Column:
    return F.translate(column, UPPER, LOWER)


def words(text: str) -> Column:
    """The words of a text column as written; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD_CHARACTER}+)"), F.lit(1))


def _phrase_pattern(phrase: str) -> str:
    return rf"(?i)(?<!{WORD_CHARACTER}){(NOT_WORD + '+').join(phrase.split())}(?!{WORD_CHARACTER})"


def phrase_places(phrases: dict[str, str]) -> Column:
    """For each phrase the word positions where it starts, from the columns text and words.

    Only texts that hold a phrase have their words compared one by one.
    """
    word = F.col("words")

    def places(phrase: str) -> Column:
        first, *rest = phrase.split()
        same = lambda i, w: ascii_lower(F.get(word, i)) == w

        def starts(i: Column) -> Column:
            here = same(i, first)
            for k, w in enumerate(rest, 1):
                here = here & same(i + k, w)
            return F.coalesce(here, F.lit(False))

        return F.filter(F.sequence(F.lit(0), F.size(word) - 1), starts)

    held = F.col("text").rlike("|".join(map(_phrase_pattern, phrases)))
    nowhere = F.array_repeat(F.array().cast("array<int>"), len(phrases))
    return F.when(held, F.array(*map(places, phrases))).otherwise(nowhere)


def by_frequency(docs: DataFrame, templates: list[tuple[str, str]]) -> list[str]:
    """All words of the templates, in order of rising frequency over all texts."""
    vocabulary = sorted({w for _, t in templates for w in t.split()})
    counts = (
        docs.select(F.explode(words("text")).alias("word")).select(F.lower("word").alias("word"))
        .where(F.col("word").isin(vocabulary)).groupBy("word").count()
    )
    frequency = {r["word"]: r["count"] for r in counts.collect()}  # at most one row for each template word
    return sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))


def with_blocks(read: DataFrame, order: list[str], templates: list[tuple[str, str]], containment: float) -> DataFrame:
    """``read`` (text, words, ...) with blocks: the different blocks of each text, as their template words in ``order``.

    A block of BLOCK_WORDS words starts at every template word, so that each
    passage of that length has all its template words in one block, wherever
    it stands.  Blocks without a word of any template's prefix are left out.
    """
    prefixes = sorted({w for _, t in templates for w in _prefix(t, order, containment)})
    held = F.col("text").rlike(f"(?i)(?<!{WORD_CHARACTER})(?:{'|'.join(map(re.escape, prefixes))})(?!{WORD_CHARACTER})")
    vocabulary, rare = F.array(*map(F.lit, order)), F.array(*map(F.lit, prefixes))
    block = lambda i: F.slice("lower", i + 1, F.lit(BLOCK_WORDS))
    starts = F.filter(
        F.sequence(F.lit(0), F.size("lower") - 1),
        lambda i: F.array_contains(vocabulary, F.get("lower", i)) & F.arrays_overlap(block(i), rare),
    )
    # As strings, equal blocks are found by hashing; arrays would be compared with each other.
    joined = F.array_distinct(F.transform(starts, lambda i: F.array_join(F.array_intersect(vocabulary, block(i)), " ")))
    blocks = F.transform(joined, lambda b: F.split(b, " "))
    lowered = read.withColumn("lower", F.when(held, F.transform("words", F.lower)))
    return lowered.withColumn("blocks", F.when(F.col("lower").isNotNull(), blocks)).drop("lower")


def join_templates(read: DataFrame, key: str, order: list[str], templates: list[tuple[str, str]], containment: float) -> DataFrame:
    """(key, label, contained): rows of ``read`` (key, blocks) with a block that holds at least that share of a template.

    Template and block are sets of words in ``order``.  A template only meets
    blocks that hold one of its rarest words (its prefix), have enough
    template words, and can still reach the threshold from the positions of
    the shared word; what remains is compared in full.
    """
    prefixes = []
    for label, template in templates:
        tokens = sorted(set(template.split()), key=order.index)
        least = math.ceil(containment * len(tokens))
        for at, word in enumerate(_prefix(template, order, containment)):
            values = {"word": word, "at": at, "label": label, "least": least}
            prefixes.append(
                F.struct(*[F.lit(v).alias(k) for k, v in values.items()], F.array(*map(F.lit, tokens)).alias("tokens"))
            )
    wanted = read.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    size, tokens = F.size("block"), F.size("tokens")
    reachable = F.least("at", "block_at") + 1 + F.least(tokens - F.col("at"), size - F.col("block_at")) - 1
    contained = F.size(F.array_intersect("tokens", "block"))
    return (
        read.select(key, F.explode("blocks").alias("block"))
        .select(key, "block", F.posexplode("block").alias("block_at", "word"))
        .join(F.broadcast(wanted), "word")
        .where((size >= F.col("least")) & (reachable >= F.col("least")))
        .where(contained >= F.col("least"))
        .groupBy(key, "label").agg(F.max(contained / tokens).alias("contained"))
    )


def template_matches(docs: DataFrame, templates: list[tuple[str, str]], containment: float) -> DataFrame:
    """(doc_id, label, contained): texts with a passage of BLOCK_WORDS words that holds at least that share of a template."""
    order = by_frequency(docs, templates)
    read = with_blocks(docs.select("doc_id", "text", words("text").alias("words")), order, templates, containment)
    return join_templates(read, "doc_id", order, templates, containment)


def _prefix(template: str, order: list[str], containment: float) -> list[str]:
    """Words of which every sufficiently similar block holds at least one."""
    tokens = sorted(set(template.split()), key=order.index)
    return tokens[: len(tokens) - math.ceil(containment * len(tokens)) + 1]


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    containment: float = 0.9,
) -> DataFrame:
    """Licence labels of every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the smallest and largest start of a phrase, else null),
    base_labels and labels (sorted, comma-joined; the latter with those of
    templates) and score: 1 with a phrase, else the largest contained share of
    a template, else 0.  A null text counts as empty.  Each row is labelled by
    its own text, whatever its doc_id; other columns are ignored.
    """
    order = by_frequency(docs, templates)
    read = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", words("text").alias("words"))
    scanned = written(
        with_blocks(read, order, templates, containment)
        .select("row", "doc_id", F.size("words").alias("n_words"), phrase_places(phrases).alias("places"), "blocks"),
        "scanned",
    )
    matches = join_templates(scanned, "row", order, templates, containment).groupBy("row").agg(
        F.collect_set("label").alias("template_labels"), F.max("contained").alias("contained")
    )
    starts = F.flatten("places")
    names = F.array(*map(F.lit, phrases.values()))
    found = F.filter(F.arrays_zip(names.alias("label"), "places"), lambda x: F.size(x["places"]) > 0)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return scanned.withColumn("phrase_labels", F.transform(found, lambda x: x["label"])).join(matches, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(F.col("phrase_labels")).alias("base_labels"),
        joined(F.concat("phrase_labels", F.coalesce("template_labels", none))).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )
