import random
import re
from collections import Counter, defaultdict

import numpy as np

from orderflow.llm.divergence import shares, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, counts string"


def brute_force(rows, min_docs, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: Counter({t: c[t] for t in kept}) for (g, s), c in counts.items() if g == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (c.total() + 2 * len(kept)) for t in kept}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        whole, p = share(sum(groups.values(), Counter())), {s: share(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(apart(p[s][t], whole[t]), t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:last]
                out |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    return out


def corpus():
    """Made-up texts with terms of all lengths, marks, digits and rows without a language or source."""
    rng = random.Random(4)
    letters = "abcdefghijABCXYZéß漢"
    lengths = (1, 2, 3, 7, 8, 9, 15, 16, 17, 18, 40)
    words = ["".join(rng.choice(letters) for _ in range(rng.choice(lengths))) for _ in range(150)]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "de", "", None]), rng.choice(["a", "b", "c", "é", None])
        part = words[:: 2 if source == "b" else 1]
        text = "".join(rng.choice(part[: rng.randint(2, 75)]) + rng.choice([" ", "-", "1", "\n", "\0", "."]) for _ in range(rng.randint(0, 60)))
        rows.append((i // 2, rng.choice([text, text, text, None]), lang, source))
    return [*rows, (900, "x " * 30_000, "en", "a"), (901, "y" * 60_000, "en", "b"), (902, "lonely", "xx", "a"), (903, None, "xx", "b"), (904, None, "yy", "b")]


def frame(spark, rows):
    """Documents with further columns whose names also occur in results."""
    return spark.createDataFrame([(*r, "extra", 1, "extra") for r in rows], SCHEMA)


def test_equals_brute_force(spark):
    rows = corpus()
    got = source_divergence(frame(spark, rows).repartition(4), min_docs=5).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_force(rows, 5)


def test_empty_table(spark):
    assert source_divergence(frame(spark, [])).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 123_456_789_012, 4 * 10**15]), 5 * 10**15
    assert shares(counts, np.array(total), 1000).tolist() == [1 + 10**9 * (c + 2) // (total + 2000) for c in counts.tolist()]
