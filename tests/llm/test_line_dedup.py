import random

from orderflow.llm.line_dedup import remove_repeated_lines

from tests.llm.helpers import frame


def brute_force(rows, size, words=8):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = (text or "").split("\n")
        solid = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        gone = set()
        for s in range(len(solid)):
            for n in range(1, min(size, len(solid) - s) + 1):
                window = tuple(lines[i].strip(" \t\r") for i in solid[s : s + n])
                if n == size or sum(max(len(x.split()), len(x) // 10) for x in window) >= words:
                    if window in seen:
                        gone |= set(solid[s : s + n])
                    seen.add(window)
        out[doc] = (len(solid), len(gone), None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def corpus():
    """Made-up texts of few different lines, with blank ones, stray spaces and copied runs."""
    rng = random.Random(6)
    line = lambda: rng.choice(["", " ", "a", "b ", "é", "long line\r", *map(str, range(40))])
    shared = [line() for _ in range(30)]
    rows = []
    for i in range(2, 90):
        a = rng.randint(0, 25)
        rows.append((i, "\n".join([line() for _ in range(rng.randint(0, 12))] + shared[a : a + rng.randint(0, 9)] + [line() for _ in range(3)])))
    return [*rows, (1, "\n".join(shared)), (90, None), (91, ""), (92, "\n\n\n"), (93, "same\n" * 3000), (94, "x")]


def test_deletes_exactly_the_later_copies_of_runs(spark):
    rows = corpus()
    for size in (3, 2):
        got = remove_repeated_lines(frame(spark, rows).repartition(4), min_lines=size).collect()
        assert {r.doc_id: (r.n_lines, r.n_removed, r.kept) for r in got} == brute_force(rows, size)


def test_deletes_long_lines_without_neighbours(spark):
    """Made-up texts of lines with one to twelve words, some repeated alone, in pairs or as whole texts."""
    rng = random.Random(7)
    pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 12))) for _ in range(60)] + ["字" * 90, "字" * 9]
    rows = [(i, "\n".join(rng.choice([*pool, "", str(rng.random())]) for _ in range(rng.randint(1, 9)))) for i in range(200)]
    got = remove_repeated_lines(frame(spark, rows).repartition(4)).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed, r.kept) for r in got} == brute_force(rows, 3)
    line = "one line of eight words stands here alone"
    got = remove_repeated_lines(frame(spark, [(1, f"x\n{line}"), (2, f"{line}\ny"), (3, line), (4, "x")])).collect()
    assert {r.doc_id: r.kept for r in got} == {1: f"x\n{line}", 2: "y", 3: "", 4: "x"}


def test_odd_tables(spark):
    assert remove_repeated_lines(frame(spark, [])).count() == 0
    text = "a\nb\nc"
    got = remove_repeated_lines(frame(spark, [(None, text), (5, text), (5, text), (6, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept) for r in got) == [(0, 0, text), (5, 0, text), (5, 0, text), (6, 3, "")]
