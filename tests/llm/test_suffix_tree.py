"""How questions about words after a context are written, and how much a block of texts holds."""

import tracemalloc

import numpy as np
import pyarrow as pa

from clickflow.llm import suffix_tree


def test_groups_of_numbers_are_read_as_written():
    sizes = np.array([0, 2, 0, 3, 1, 0], np.uint8)
    values = np.array([7, 4_000_000_000, 5, 6, 4_294_967_295, 1], np.uint32)
    steps = suffix_tree._steps_within(values, sizes)
    assert steps.tolist() == [7, 3_999_999_993, 5, 1, 4_294_967_289, 1]
    assert suffix_tree._summed_within(steps, sizes).tolist() == values.tolist()


def test_a_full_block_asks_within_300_mb():
    # Made-up tokens of a full block, each word about six bytes, all of them frequent in the corpus.
    size = suffix_tree._BLOCK_BYTES // 6
    rng = np.random.default_rng(1)
    words = np.unique(rng.integers(2, 1 << 62, 50_000).astype(np.uint64))
    places = np.minimum(rng.zipf(1.2, size + 1), len(words)).astype(np.uint32) - 1
    counts = np.arange(len(words), 0, -1)
    documents = pa.array([[{"id": 1, "trained": True, "n_tokens": size}]])
    planes = suffix_tree.zstandard.compress(places.view(np.uint8).reshape(-1, 4).T.tobytes())
    stored = pa.table({"block__": [0], "documents": documents, "words": [suffix_tree.packed(suffix_tree._steps(words), counts)], "places": [planes]})
    seen = np.full(len(words), 1000)
    answers = pa.table({"level": [0], "part": pa.array([0], pa.int32()), "packed": [suffix_tree.packed(seen, np.zeros(len(words), np.int64))]})
    tracemalloc.start()
    try:
        block = suffix_tree._Block(stored, 1, 20, 2)
        block.learn(answers, size, len(words), [], 1)
        assert block.run_questions().num_rows == 1
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 300 << 20
