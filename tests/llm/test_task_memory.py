"""What a task holds while it works through a large batch of texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from verdictflow.llm import ngram_join, substring_dedup, toxicity


@pytest.fixture(scope="module")
def batch():
    """6 MB of made-up words."""
    numbers = np.random.default_rng(5).integers(10_000, 99_999, (2_000, 500))
    texts = [" ".join(map(str, row)) for row in numbers.tolist()]
    ids = pa.array(range(len(texts)))
    return pa.RecordBatch.from_arrays([ids, ids, ids, pa.array(texts)], ["doc", "tag", "toxic", "text"])


@pytest.mark.parametrize(
    "mapper",
    [
        substring_dedup._minimiser_counts(20),
        substring_dedup._packed_super_kmers(20, 8, np.zeros(0, dtype=np.uint64)),
        ngram_join._packed_keys(5, 80, 128),
        toxicity._term_counts,
    ],
    ids=["minimisers", "windows", "segments", "terms"],
)
def test_a_task_holds_few_times_its_texts(batch, mapper):
    tracemalloc.start()
    try:
        for _ in mapper(iter([batch])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 10 * batch["text"].nbytes
