import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm.byte_pair import encode_documents
from orderflow.llm.packing import best_fit_decreasing, pack_documents

from tests.llm.helpers import frame


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_each_piece_goes_into_the_tightest_row(sizes):
    rows, spaces = [], []
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [s for s in spaces if s >= sizes[piece]]
        if fits:
            spaces[spaces.index(min(fits))] -= sizes[piece]
        else:
            spaces.append(30 - sizes[piece])
    rows = best_fit_decreasing(np.array(sizes, dtype=int), 30)
    assert sorted(i for row in rows for i in row) == list(range(len(sizes)))
    assert sorted(30 - sum(sizes[i] for i in row) for row in rows) == sorted(spaces)


def test_every_token_is_packed_once_and_in_order(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["the", "ou", "née", "12"]) for _ in range(rng.randint(0, 200)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "word " * 5000)]
    docs = frame(spark, rows).repartition(3)
    want = {r.doc_id: r.ids for r in encode_documents(docs).collect()}
    got = {doc: {} for doc in want}
    packed = pack_documents(docs, length=128, group_tokens=3000).collect()
    for r in packed:
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u4")
        assert len(ids) == len(positions) == 128 and set(ids[r.segment_ends[-1] :]) <= {50256}
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:]):
            got[doc][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {doc: [i for _, part in sorted(parts.items()) for i in part] for doc, parts in got.items()} == want
    assert sum(len(i) for i in want.values()) / (128 * len(packed)) > 0.95


def test_long_gaps_lose_nothing(spark):
    """Made-up texts whose white space takes up a million characters."""
    gaps = [" " * 1_000_000 + "x", "a" + "\n" * 5000 + "b" + " " * 3000, "\t" * 2000 + " y", " " * 1500]
    docs = frame(spark, list(enumerate(gaps)))
    want = {r.doc_id: r.ids for r in encode_documents(docs).collect()}
    got = {doc: {} for doc in want}
    for r in pack_documents(docs, length=4096).collect():
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:]):
            got[doc][start] = np.frombuffer(r.ids, "<u2")[a:b].tolist()
    assert {doc: [i for _, part in sorted(parts.items()) for i in part] for doc, parts in got.items()} == want


def test_empty_table_and_missing_ids(spark):
    assert pack_documents(frame(spark, [])).count() == 0
    (row,) = pack_documents(frame(spark, [(None, "a b"), (None, "a b")]).coalesce(1)).collect()
    assert row.doc_ids == [None, None] and row.segment_ends == [0, 2, 4]
