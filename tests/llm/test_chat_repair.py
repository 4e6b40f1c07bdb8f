"""Chat repair against a search through all edits of small made-up conversations."""

import functools
import hashlib
import random
import re

from reelpulse.llm.chat_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost int, seen string"  # with names that the operator uses itself
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow; system only at the start


def expected(turns):
    """The operator's row for one conversation, from (turn, role, text)."""
    turns = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = []
    for i, (_, role, text) in enumerate(turns):
        marks = re.sub(r"[\x20\x09-\x0D]", "", text)
        seen = (role, text) in [t[1:] for t in turns[:i]]
        faults.append("blank" if not marks else "duplicate" if seen else "truncated" if marks[-1] not in ".!?" else "")

    @functools.cache
    def best(i, last, inserted):
        """Cheapest (cost, audit, lines) from turn i on, after the initial ``last``."""
        found = []
        if i == len(turns):
            if last in ("", "a"):
                found.append((0, "", ()))
        else:
            _, role, text = turns[i]
            cost, audit, lines = best(i + 1, last, 0)
            found.append((cost + 4, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                for edit, new, price in [("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)]:
                    if new[:1] and new[:1] in AFTER[last]:
                        cost, audit, lines = best(i + 1, new[0], 0)
                        found.append((cost + price + extra, edit + audit, ((new, text), *lines)))
        if inserted < 3:
            for new in ("user", "assistant"):
                if new[0] in AFTER[last]:
                    cost, audit, lines = best(i, new[0], inserted + 1)
                    found.append((cost + 3, "I" + audit, ((new, ""), *lines)))
        return min(found, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [t[1][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return (gaps, *map(faults.count, ["blank", "duplicate", "truncated"]), illegal, cost, audit, digest)


def test_equals_a_search_through_all_edits(spark):
    rng = random.Random(3)
    chats = {0: [(None, None, None)], 1: [(0, "system", "A.")], 2: [(5, "user", "Ü? "), (5, "user", "Ü? "), (9, "assistant", "B!\n")], 3: [(i, "user", "x" * i) for i in range(60)]}
    for conv in range(4, 400):
        roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why", "", " \t", None, "So?\n"]
        chats[conv] = [(rng.choice([None, *range(8)]), rng.choice(roles[: rng.choice([2, 6])]), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
    rows = [(c, *t, 1, "x") for c, turns in chats.items() for t in turns]
    rng.shuffle(rows)
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {c: expected(turns) for c, turns in chats.items()}


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
