import random
from collections import Counter

from orderflow.llm.fingerprints import fingerprint_documents, likeness, signature

from tests.llm.helpers import frame


def words(rng, n):
    return [rng.choice("abcdefgé") * rng.randint(1, 6) for _ in range(n)]


def test_likeness_follows_the_generalised_jaccard_similarity():
    rng = random.Random(2)
    for share in (0.1, 0.3, 0.5, 0.8, 1.0):
        a = words(rng, 400)
        b = a[: int(400 * share)] + words(rng, 400 - int(400 * share))
        x, y = Counter(a), Counter(b)
        exact = sum((x & y).values()) / sum((x | y).values())
        got = likeness(signature(" ".join(a).encode(), 2048), signature(" ".join(b).encode(), 2048))
        assert abs(got - exact) < 0.05


def test_edited_texts_and_order(spark):
    rng = random.Random(4)
    rows = [(i * 3 - 20, " ".join(words(rng, rng.randint(0, 50)))) for i in range(100)] + [(7000, None), (8000, "é🙂é"), (9000, "é" * 40_000)]
    want = {}
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        want[doc] = (len(text), text[: len(text) - half] + after[:half])
    got = fingerprint_documents(frame(spark, rows).repartition(5)).collect()
    assert {r.doc_id: (r.n_chars, r.edited) for r in got} == want and len(got) == len(rows)
    marks = {r.doc_id: r for r in got}
    for (doc, _), (after, _) in zip(rows, rows[1:] + rows[:1], strict=True):
        same = sum(marks[doc].fingerprint[i : i + 4] == marks[after].fingerprint[i : i + 4] for i in range(0, 256, 4))
        assert marks[doc].near_next == same / 64


def test_odd_tables(spark):
    assert fingerprint_documents(frame(spark, [])).count() == 0
    one = fingerprint_documents(frame(spark, [(1, "a b")])).head()
    assert one.edited == "a a" and one.near_next == 1
    got = fingerprint_documents(frame(spark, [(None, "xy"), (3, "a b c"), (3, "a b c"), (4, "")])).collect()
    assert sorted((r.doc_id or 0, r.n_chars, r.edited) for r in got) == [(0, 2, "x"), (3, 5, "a b"), (3, 5, "a ba "), (4, 0, "")]
