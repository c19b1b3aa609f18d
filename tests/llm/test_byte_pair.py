import os
import random
from contextlib import closing

import numpy as np
import tiktoken

from orderflow.llm.byte_pair import _DECODE, RANK_FILE, SPLIT, Codec, coding_tables, decode_documents, encode_documents, read_ranks

from tests.llm.helpers import frame


def texts():
    """Made-up texts of letters, digits, marks, contractions and every kind of white space."""
    rng = random.Random(11)
    parts = ["the", "Don't", "we'll", "'s", "''s", "x'", "é", "straße", "12", "٣", "²", "…", "!?", "漢字", "🙂", "\x1c", "\x00", "é"]
    spaces = [" ", "  ", "   ", "\n", " \n", "\n ", "\t\t", "\xa0", "　 ", "\x85", "", "\r\n\r\n"]
    out = ["".join(rng.choice(parts) + rng.choice(spaces) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    long = "".join(rng.choice("abcdeinorst") for _ in range(30_000))
    return [*out, long, None, "", " ", "   ", "a" * 3000, "<|endoftext|>", "ab " * 20_000]


def test_matches_the_library_and_round_trips(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = list(enumerate(texts()))
    encoded = encode_documents(frame(spark, [*rows, (None, "a b")]).repartition(3))
    got = {r.doc_id: r for r in encoded.collect()}
    for doc, text in rows:
        assert got[doc].ids == library.encode_ordinary(text or ""), text
        assert bytes(got[doc].decoded).decode() == (text or "")
    assert got[None].ids == library.encode_ordinary("a b")
    decoded = {r.doc_id: r.text for r in decode_documents(encoded).collect()}
    assert all(decoded[doc] == (text or "") for doc, text in rows)


def test_empty_table(spark):
    assert encode_documents(frame(spark, [])).count() == 0


def test_decoding_looks_ids_up_without_regrouping_them():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300}
    with closing(Codec(ranks, coding_tables(ranks))) as codec:
        rows = [[300, 99], [], [-1, -2, 97, 299, 5000, 98]]
        assert codec.decode([np.array(row, dtype=np.int32).tobytes() for row in rows]) == [b"abc", b"", b"ab"]
        plan = codec.db.sql(f"EXPLAIN {_DECODE}").fetchall()[0][1].replace("_", " ").title()
    assert "Group By" not in plan and "Hash Join" not in plan
