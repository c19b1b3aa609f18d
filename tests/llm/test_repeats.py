import numpy as np

from orderflow.llm.repeats import Entries, sort_out


def test_contexts_that_differ_only_in_high_bits_are_no_copies():
    context = np.array([5, 5 + 2**32, 5], dtype=np.uint64)
    entries = Entries.of(np.ones(3, dtype=np.uint64), context, np.array([1, 2, 3]), np.zeros(3))
    found, later, opened, _ = sort_out(Entries.unpacked(entries.packed()), within=False)
    assert found.doc[later].tolist() == [3]
    assert found.doc[opened].tolist() == [1, 2]
