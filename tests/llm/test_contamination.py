import random
import re

import pytest
from pyspark.sql import functions as F

from orderflow.llm.contamination import contaminated, find_contamination

from tests.llm.helpers import frame


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = {}
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            size = min(13, len(p))
            for s in range(len(p) - size + 1 if p else 0):
                for at in range(len(w) - size + 1):
                    if w[at : at + size] == p[s : s + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        out[doc] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def corpus(rng, short):
    """Made-up items and documents that quote parts of them."""
    words = lambda n: [rng.choice(["the", "ÉA", "éa", "x1", "Ou", "b"]) + rng.choice(["", "s", "T"]) * rng.randint(0, 3) for _ in range(n)]
    items = [(i, words(rng.randint(13, 60))) for i in range(12)] + [(20, words(13))]
    items += [(30 + n, words(n)) for n in short] + [(50, [])]
    docs = []
    for i in range(80):
        w = words(rng.randint(0, 150))
        for _ in range(rng.randint(0, 3)):
            _, passage = rng.choice(items)
            a = rng.randint(0, max(0, len(passage) - 12))
            at = rng.randint(0, len(w))
            w[at:at] = passage[a : a + rng.randint(10, 30)]
        docs.append((i, rng.choice([" ", ", ", "\n-"]).join(w)))
    return docs + [(90, None), (91, ""), (92, "?!"), (93, " ".join(items[0][1]) * 300)], [(i, " ".join(w)) for i, w in items] + [(None, None)]


@pytest.mark.parametrize("short, broadcast_rows", [([], 500_000), ([1, 2, 5, 12], 3)])
def test_hits_equal_those_of_a_full_search(spark, short, broadcast_rows):
    docs, items = corpus(random.Random(len(short)), short)
    hits = find_contamination(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), broadcast_rows=broadcast_rows)
    got = hits.withColumn("contaminated", contaminated(hits)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == brute_force(docs, items)


def test_empty_tables_and_repeated_rows(spark):
    item = " ".join(f"w{i}" for i in range(13))
    items = spark.createDataFrame([("a", item), ("a", item), (None, item)], "item_id string, text string")
    assert find_contamination(frame(spark, []), items).count() == 0
    docs = frame(spark, [(1, item), (1, item), (None, item), (2, "x")])
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, tuple(r["items"])) for r in find_contamination(docs, items).collect()) == [
        (0, 13, 0, ()), (1, 13, 13, ("a",)), (1, 13, 13, ("a",)), (2, 1, 0, ())
    ]
    none = find_contamination(docs, items.where(F.lit(False)))
    assert none.agg(F.sum("n_hit")).head()[0] == 0
