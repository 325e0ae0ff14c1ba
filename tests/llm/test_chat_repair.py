"""Repaired conversations against every possible repair, on made-up turns."""

from itertools import product

import pytest

from courtline.llm.chat_repair import NEXT, START, Costs, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, part int, position string"
LABEL = {"system": 1, "user": 2, "assistant": 3}


def cheapest(roles, costs=Costs()):
    """The least total cost over all roles and insertions."""
    totals = []
    for chosen in product((1, 2, 3), repeat=len(roles)):
        before, total = START, 0
        for role, given in zip(chosen, roles):
            label = LABEL.get((given or "").strip().lower(), 0)
            total += 0 if role == label else costs.fill if not label else costs.relabel
            if role not in NEXT[before]:
                steps = [costs.merge] * (role == before) + [costs.insert for new in NEXT[before] if role in NEXT[new]]
                total += min(steps, default=10 ** 6)
            before = role
        totals.append(total)
    return min(totals)


def parsed(rendered):
    """(role, text) turns of a rendered conversation."""
    turns = [t.split("|>\n", 1) for t in rendered.split("<|end|>\n")[:-1]]
    return [(role.removeprefix("<|"), text) for role, text in turns]


@pytest.mark.parametrize("partitions", ["1", "9"])
def test_every_conversation_is_legal_at_the_least_cost(spark, partitions):
    # Made-up conversations of every order of roles up to five turns.
    conversations = [c for n in range(1, 5) for c in product(["user", " Assistant", "SYSTEM", None, "tool"], repeat=n)]
    rows = [(i, t, role, f"t{t}", 0, "clash") for i, c in enumerate(conversations) for t, role in enumerate(c)]
    rows += [(9999, t, "user" if t % 3 else "assistant", "x", 0, "") for t in range(3000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    turns = {}
    for row in found:
        turns.setdefault(row.conv_id, []).append(row)
    assert len(found) == len(rows)
    for conv, parts in turns.items():
        parts.sort(key=lambda r: r.position)
        assert [p.position for p in parts] == list(range(len(parts)))
        if conv != 9999:
            assert sum(p.cost for p in parts) == cheapest(conversations[conv])
        state = START
        for role, _ in parsed("".join(p.rendered for p in parts)):
            assert LABEL[role] in NEXT[state]
            state = LABEL[role]


def test_a_long_conversation_is_cut_nowhere(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"text {t}", 0, "") for t in range(500)]
    found = repaired_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert parsed("".join(r.rendered for r in found)) == [(r[2], r[3]) for r in rows]


def test_odd_turns(spark):
    rows = [(None, 1, "user", None, 0, ""), (None, None, None, "a", 0, ""), (2, 1, "user", "same", 0, ""), (2, 1, "user", "same", 0, "")]
    found = repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = {c: "".join(r.rendered for r in sorted(found, key=lambda r: r.position) if r.conv_id == c) for c in (None, 2)}
    assert texts[2] == "<|user|>\nsame\nsame<|end|>\n" and len(found) == 4
    assert parsed(texts[None])[0][1].startswith("a")
    assert repaired_turns(spark.createDataFrame([], SCHEMA)).collect() == []
