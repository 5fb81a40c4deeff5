"""Hashes of ranges: equal for equal strings, and different for strings made to collide."""

import numpy as np
import pyarrow as pa

from tillroll.llm.text_block import RangeHashes, TextBlock


def thue_morse(size, zero, one):
    return "".join(one if bin(i).count("1") % 2 else zero for i in range(size))


def test_regular_strings_differ():
    for size in (1024, 4096, 65536):
        texts = [thue_morse(size, "a", "b"), thue_morse(size, "b", "a"), thue_morse(size, "a", "b")]
        block = TextBlock(pa.array(texts))
        a, b, c = block.hashes().of(block.bounds[:-1], block.bounds[1:])
        assert a == c and a != b


def test_ranges_anywhere():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 1 << 63, 70_000, np.uint64)
    codes[40_000:60_000] = codes[:20_000]
    hashes, starts = RangeHashes(codes), rng.integers(0, 19_000, 500)
    ends = starts + rng.integers(0, 1000, 500)
    assert (hashes.of(starts, ends) == hashes.of(starts + 40_000, ends + 40_000)).all()
    assert (hashes.of(starts, ends + 1) != hashes.of(starts + 40_001, ends + 40_002)).all()
