"""Filters of keys keep every key when they shrink."""

import numpy as np

from tillroll.llm.repeats import compact, is_known, new_filter


def test_compact_filters_keep_all_keys():
    r = np.random.default_rng(1)
    for bits, n in [(27, 0), (27, 50_000), (22, 3), (20, 900_000)]:
        keys, others = r.integers(0, 1 << 64, (2, n + 1000), dtype=np.uint64)
        keys = keys[:n]
        known = new_filter(bits)
        slot = keys >> np.uint64(64 - bits)
        np.bitwise_or.at(known, slot >> np.uint64(6), np.uint64(1) << (slot & np.uint64(63)))
        small = compact(known)
        assert len(small) <= len(known)
        assert is_known(small, keys).all()
        assert is_known(small, others).mean() < 0.07 or len(small) == len(known)
