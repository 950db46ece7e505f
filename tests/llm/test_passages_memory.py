"""How much of a part's text the search for repeated passages holds at once."""

import random
import tracemalloc

import pyarrow as pa

from ledgerlens.llm import passages


def test_a_task_hashes_little_text_at_once():
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(300)) for _ in range(2_000)]  # made up: numbers as words
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        keys, n = passages._retained(iter([batch]), 50)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(keys) and (n == 1).all()
    assert most < 60_000_000
