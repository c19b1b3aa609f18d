import random
import re
from collections import Counter

import pytest

from orderflow.llm.spelling import gram_prefix, grams, group_spellings, last_forms, near_words, pivots

from tests.llm.helpers import frame


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts, min_chars=6, min_count=5, times=5):
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in found.items() if len(w) >= min_chars and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def edited(rng, word, letters):
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1 :]])


@pytest.mark.parametrize("letters", ["ab", "abcdefé", "abcdefghijklmnopqrstuvwxyzÿ"])
def test_equals_brute_force(spark, letters):
    """Made-up words with chains of edits; of two letters only, so that pairs of letters repeat within a word."""
    rng = random.Random(len(letters))
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(4, 11))) for _ in range(60)]
    for _ in range(300):
        words.append(edited(rng, rng.choice(words), letters))
    rows = [(i, " ".join(rng.choice(words[: rng.choice([5, 40, 360])]) + rng.choice(["", "", ",", "-x"]) for _ in range(40))) for i in range(400)]
    rows += [(None, words[0].upper()), (1, None), (1, ""), (2, "z" * 50_000), (3, (words[1] + " ") * 20_000)]
    got = group_spellings(frame(spark, rows).repartition(4)).collect()
    want = brute_force([t for _, t in rows])
    assert len(got) == len(want) > 50
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want


def test_pivots_are_the_lightest_separate_pairs():
    rng = random.Random(5)
    for _ in range(500):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(4, 9)))
        weight = {a + b: rng.randint(0, 9) for a in "abc" for b in "abc"}
        prefix = gram_prefix(word, weight)
        a, b = pivots(prefix)
        chosen = dict(prefix)
        assert b - a >= 2 and chosen[a] + chosen[b] == min(v + w for i, v in prefix for j, w in prefix if j - i >= 2)
        assert len(prefix) >= 3 and max(chosen.values()) == sorted(weight[g] for g in grams(word))[2]


def test_forms_lead_to_the_last(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(13)] + [("x", "w5")], "word string, form string")
    assert {r.word: r.root for r in last_forms(forms).collect()} == {**{f"w{i}": "w13" for i in range(13)}, "x": "w13"}


def test_odd_tables(spark):
    assert group_spellings(frame(spark, [])).count() == 0
    assert near_words(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        group_spellings(frame(spark, []), min_chars=3)
