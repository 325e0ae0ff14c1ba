"""Packed pieces: every token id once, no gaps, little padding."""

import os
import zlib

import numpy as np
import pytest
import tokenizers

from courtline.llm.cutting_stock import cut
from courtline.llm.packing import packed


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(df, rows, vocabulary, room=2048):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    texts = dict(rows)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    pieces = df.collect()
    sequences, covered = {}, {i: [] for i in ids}
    for p in pieces:
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert p.doc_tokens == len(ids[p.doc_id]) and p.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        covered[p.doc_id].append((p.start, p.start + p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.offset + p.length))
    for i, spans in covered.items():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] == len(ids[i]) and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= room and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    return len(sequences), sum(map(len, ids.values()))


def test_odd_texts(spark, vocabulary):
    texts = [None, "", "<|endoftext|> a", "tail  \n\n ", "é̀ 中文 \U0001f600", "it's  2024!", "a" * 5000, "long words " * 4000,
             *("same length" for _ in range(40))]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, 5, "clash") for i, t in rows], "doc_id long, text string, length int, size string")
    check(packed(df, vocabulary), rows, vocabulary)
    assert packed(df.where("false"), vocabulary).collect() == []


def test_given_documents_with_little_padding(spark, data_root, vocabulary):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    sequences, tokens = check(packed(docs, vocabulary), [(r.doc_id, r.text) for r in docs.collect()], vocabulary)
    assert tokens / (sequences * 2048) > 0.97


def test_long_runs_of_blanks(spark, vocabulary):
    rows = [(1, " " * 2_000_000), (2, "a" + "\n" * 300_000 + " b"), (3, "\t \n" * 100_000 + "<|endoftext|>c")]
    check(packed(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary), rows, vocabulary)


def test_short_documents_fill_their_sequences(spark, vocabulary):
    for texts in (["one two"] * 5000, [None] * 4100, ["a b c d e"[:2 * (i % 5) + 1] for i in range(6000)]):
        rows = list(enumerate(texts))
        sequences, tokens = check(packed(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary), rows, vocabulary)
        assert tokens / 2048 > 0.95 * (sequences - 1)


def test_ids_are_kept_on_request(spark, vocabulary):
    df = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    row = packed(df, vocabulary, keep_ids=True).first()
    assert row.ids == [*tokenizers.Tokenizer.from_file(vocabulary).encode("one two three", add_special_tokens=False).ids, 1]


def test_plans_place_every_piece_once():
    rng = np.random.default_rng(4)
    for room, demand in [(10, [0] * 10), (10, [0] * 9 + [3]), (7, [5, 0, 1, 9, 0, 0, 2]), (64, rng.integers(0, 500, 64))]:
        demand = np.array(demand)
        patterns, times = cut(demand, room)
        assert (times @ patterns == demand).all() and (times > 0).all()
        assert (patterns @ np.arange(1, room + 1) <= room).all()
        # No plan needs fewer sequences than the pieces fill.
        assert times.sum() <= np.ceil(demand @ np.arange(1, room + 1) / room) * 1.02 + 2
