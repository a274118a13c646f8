"""Work and memory that must not grow faster than their input; all texts are made up."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pedalwise.llm import toxicity
from pedalwise.llm.bloom import build_filter, may_contain
from pedalwise.llm.components import connected_components
from pedalwise.llm.scratch import Scratch


def test_a_long_chain_of_links_takes_few_rounds(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 5001)], "a long, b long")
    with Scratch(spark, "chain") as scratch:
        found = {r.id: r.component for r in connected_components(links, scratch).collect()}
        assert scratch.tables <= 20
    assert found == {i: 0 for i in range(1001)} | {5000: 5000, 5001: 5000}


def test_learning_takes_memory_in_proportion_to_the_text():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 10))) for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=250)) for _ in range(1000)]
    table = pa.table({"text": texts, "toxic": [i % 5 == 0 for i in range(1000)]})
    toxicity.learn(table.slice(0, 10))
    tracemalloc.start()
    toxicity.learn(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * sum(map(len, texts))


@pytest.mark.parametrize("n", [0, 10, 3_000_000])
def test_few_unknown_keys_pass_a_filter_of_any_size(spark, n):
    bits = build_filter(spark.range(n))
    assert may_contain(bits, np.arange(n)).all()
    assert may_contain(bits, np.arange(n, n + 100_000)).mean() < 0.05
    assert bits.nbytes < 2 * n + 100_000
