import random
import re

from orderflow.llm.passage_dedup import difference_cover, remove_repeated_passages

from tests.llm.helpers import frame


def brute_force(rows, width):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    seen, out = {}, {}
    for doc in sorted(words):
        for s in range(len(words[doc]) - width + 1):
            seen.setdefault(tuple(words[doc][s : s + width]), doc)
    for doc, w in words.items():
        gone = set()
        for s in range(len(w) - width + 1):
            if seen[tuple(w[s : s + width])] < doc:
                gone |= set(range(s, s + width))
        out[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def corpus():
    """Made-up texts: passages at shifting offsets, near copies, repeats within a text, odd white space."""
    rng = random.Random(5)
    words = lambda n: [rng.choice("ab") * rng.randint(1, 40) + rng.choice(["", "é", " "]) for _ in range(n)]
    shared, base = words(120), words(300)
    rows = []
    for i in range(2, 60):
        a = rng.randint(0, 60)
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words(rng.randint(0, 70)) + shared[a : a + rng.randint(40, 70)] + words(9))))
    for i in range(60, 80):
        edited = list(base)
        del edited[rng.randrange(300)]
        edited.insert(rng.randrange(299), "new")
        rows.append((i, " ".join(edited)))
    rows += [(1, " ".join(base)), (80, " ".join(base)), (81, "x " * 300), (82, "x " * 200), (83, None), (84, ""), (85, " \n "), (86, " ".join(shared[:49]))]
    return rows


def test_difference_cover_gives_every_difference():
    for period in (1, 2, 7, 31, 40):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_exactly_the_repeated_passages(spark):
    rows = corpus()
    for width in (50, 11):
        got = remove_repeated_passages(frame(spark, rows).repartition(6), min_words=width).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute_force(rows, width)


def test_empty_table_and_missing_ids(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
    text = " ".join(map(str, range(60)))
    got = remove_repeated_passages(frame(spark, [(None, text), (5, text), (6, text), (6, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 60, 0), (5, 60, 0), (6, 2, 2), (6, 60, 60)]
