"""Name clean-up and spelling reports against plain-Python renditions of their rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from orderflow import jobs
from orderflow.operators import cleanse
from orderflow.schema import ORDER_COLUMNS


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _strip(name, vocab):
    out, i = [], 0
    by_len = sorted(vocab, key=len, reverse=True)
    while i < len(name):
        hit = next((v for v in by_len if name.startswith(v, i)), None)
        if hit:
            i += len(hit)
        else:
            out.append(name[i])
            i += 1
    return "".join(out).replace("- ", "")


def test_strip_colors_matches_scan(spark, folder):
    cleansed = jobs.cleansed_rows(spark, folder).cache()
    vocab = {r.Color for r in cleansed.select("Color").distinct().collect() if r.Color is not None}
    want = Counter(
        tuple(_strip(v, vocab) if c == "ProductName" else v for c, v in zip(ORDER_COLUMNS, r))
        for r in cleansed.select(*ORDER_COLUMNS).collect()
    )
    got = Counter(tuple(r) for r in cleanse.strip_colors(cleansed).collect())
    assert got == want
    cleansed.unpersist()


def test_dormant_cleanup_matches_scan(spark, small_dir):
    cleansed = jobs.cleansed_rows(spark, small_dir)
    out, counts = cleanse.dormant_name_cleanup(cleansed)
    split = cleanse.split_size(cleansed).collect()
    vocab = {r.Color for r in split if r.Color is not None}
    want = Counter(
        tuple(_strip(r.ProductName, vocab) if k == "ProductName" else v for k, v in r.asDict().items()) for r in split
    )
    assert Counter(tuple(r) for r in out.collect()) == want
    assert sum(r["count"] for r in counts.collect()) == len(split)


def _normal(name):
    return re.sub(r"\s+", " ", name.strip()).lower()
