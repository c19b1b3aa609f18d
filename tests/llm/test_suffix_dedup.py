import hashlib
import random

from orderflow.llm.suffix_dedup import remove_repeated_bytes

from tests.llm.helpers import frame


def brute_force(rows, width):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - width + 1):
            window = data[s : s + width]
            if window in seen:
                gone[s : s + width] = [True] * width
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def corpus(seed=3):
    """Made-up texts: copies, near copies, shared passages at odd offsets, periodic and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, base = text(40), text(120)
    rows = [(i, text(rng.randint(0, 60)) + shared[rng.randint(0, 40) : rng.randint(100, 220)] + text(rng.randint(0, 30))) for i in range(2, 60)]
    for i in range(60, 90):
        cut = rng.randrange(len(base))
        rows.append((i, base[:cut] + rng.choice(["", "x", "yy "]) + base[cut + rng.randint(0, 2) :]))
    rows += [(90, base), (91, base), (1, base[10:]), (92, "ab " * 200), (93, "a" * 500), (94, "b" + "a" * 300), (95, None), (96, ""), (97, shared[:99])]
    return rows


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in df.collect()}


def test_removes_exactly_the_repeated_bytes(spark):
    rows = corpus()
    df = frame(spark, rows).repartition(7)
    assert result(remove_repeated_bytes(df)) == brute_force(rows, 100)
    assert result(remove_repeated_bytes(df, min_bytes=31)) == brute_force(rows, 31)


def test_empty_table_repeated_ids_and_missing_ids(spark):
    assert remove_repeated_bytes(frame(spark, [])).count() == 0
    text = "one two three four five six seven " * 2 + "".join(map(str, range(60)))
    got = remove_repeated_bytes(frame(spark, [(None, text), (5, text), (5, "short"), (6, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [(0, len(text), 0), (5, 5, 0), (5, len(text), 0), (6, len(text), len(text))]
