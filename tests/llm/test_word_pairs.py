"""The word-pair model against plain code, and its judgement of made-up sentences."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from math import log
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from varejo.llm import perplexity
from varejo.llm.words import CHUNK_TEXTS, chunks

KINDS = [[f"{start}{end}" for end in ("an", "el", "ir", "os", "um", "ya")] for start in ("b", "dr", "k", "m", "st", "v")]


def sentence(dice: random.Random) -> str:
    """Made-up words whose kinds always follow one another in the same order."""
    return "the " + " ".join(dice.choice(kind) for kind in KINDS) + "."


def plain_costs(texts: list[str]) -> list[float]:
    """Mean negative log probability per word, from dictionaries."""
    number = lambda word: int(perplexity.both_words(perplexity.word_pairs([word.encode()])[0])[1][0])
    words = [[0, 0, *map(number, text.replace(".", "").split())] for text in texts]
    before = defaultdict(set)
    for own in words:
        for a, b, c in zip(own, own[1:], own[2:]):
            before[b, c].add(a)
    counts = Counter()
    for pair, found in before.items():
        zeros = lambda a: next((k for k in range(15) if a >> 2 + k & 1), 15)
        n = perplexity.EXPECTED[len({(a % 4, zeros(a)) for a in found})] - 1
        if n > 0:
            counts[pair] = n
    ends, totals, begun = Counter(b for _, b in counts), Counter(), defaultdict(list)
    for (a, _), n in counts.items():
        totals[a] += n
        begun[a].append(n)

    def cuts(values):
        n = [max(1, sum(v == k for v in values)) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        raw = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        return [0, *(min(max(x, 0.1 * k), 0.9 * k) for k, x in enumerate(raw, 1))]

    pair_cuts, word_cuts, whole = cuts(list(counts.values())), cuts(list(ends.values())), max(1, sum(ends.values()))
    left = sum(word_cuts[min(3, n)] for n in ends.values()) / whole if ends else 1

    def cost(a, b):
        alone = (ends[b] - word_cuts[min(3, ends[b])]) / whole + left / perplexity.WORDS
        if not totals[a]:
            return -log(alone)
        n = counts[a, b]
        return -log((n - pair_cuts[min(3, n)] + sum(pair_cuts[min(3, k)] for k in begun[a]) * alone) / totals[a])

    return [sum(cost(a, b) for a, b in zip(own[1:], own[2:])) / max(1, len(own) - 2) for own in words]


@pytest.mark.parametrize("tasks", [1, 5])
def test_surprise_equals_plain_code(spark, monkeypatch, tasks):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 2000)
    dice = random.Random(3)
    texts = [" ".join(sentence(dice) for _ in range(dice.randrange(6))) for _ in range(60)]
    texts += [texts[7]] * 5 + ["", "once", "the the the"]
    rows = spark.createDataFrame([(k, text, "xx") for k, text in enumerate(texts)], "doc_id long, text string, lang string").repartition(tasks)
    found = {r.doc_id: r.surprise for r in perplexity.measure(rows).collect()}
    assert np.allclose([found[k] for k in range(len(texts))], plain_costs(texts), rtol=1e-4)


def test_many_slices_in_few_tasks_change_nothing(spark, monkeypatch):
    dice = random.Random(6)
    texts = [" ".join(sentence(dice) for _ in range(5)) for _ in range(80)]
    for name, value in (("BLOCK_BYTES", 2000), ("SLICE_BYTES", 200), ("TASK_BYTES", 5000), ("LEAST_TASKS", 2)):
        monkeypatch.setattr(perplexity, name, value)
    rows = spark.createDataFrame([(k, text, "xx") for k, text in enumerate(texts)], "doc_id long, text string, lang string").repartition(3)
    found = {r.doc_id: r.surprise for r in perplexity.measure(rows).collect()}
    assert np.allclose([found[k] for k in range(len(texts))], plain_costs(texts), rtol=1e-4)


def test_words_in_random_order_are_rejected(spark):
    dice = random.Random(4)
    texts = [" ".join(sentence(dice) for _ in range(20)) for _ in range(330)]
    for k in range(300, 330):
        words = texts[k].split()
        dice.shuffle(words)
        texts[k] = " ".join(words)
    texts += [texts[0]] * 200  # copies are no evidence for each other
    rows = spark.createDataFrame([(k, text, "xx") for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in perplexity.judge(rows).filter("kept").collect()}
    assert len(kept & set(range(300))) >= 295 and len(kept & set(range(300, 330))) <= 3 and set(range(330, 530)) <= kept


def test_packed_numbers_come_back():
    for values in ([], [0], [1 << 40, 3, 0], list(range(1000))):
        assert perplexity.unpacked(perplexity.packed(np.array(values, np.int64))).tolist() == values


def test_sketch_counts_different_words():
    dice = np.random.default_rng(5)
    for size in (1, 2, 5, 40, 1000):
        found = [perplexity.EXPECTED[int(np.bitwise_or.reduce(perplexity.marks(dice.integers(0, perplexity.WORDS, size, np.uint64)))).bit_count()] for _ in range(300)]
        assert 0.8 * size <= np.median(found) <= 1.25 * size


def test_pairs_of_a_block_take_little_memory():
    found = [np.random.default_rng(k).integers(0, 1 << 63, 100_000, np.uint64) for k in range(10)]
    tracemalloc.start()
    pairs = sum(len(perplexity.unpacked(own["pairs"])) for own in perplexity.pair_slices(found, 32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs > 900_000 and not found and peak < 48 * 1_000_000


def test_many_short_texts_are_cut_into_lists():
    assert [len(x) for x in chunks([None] * 70_000)] == [CHUNK_TEXTS, 70_000 - CHUNK_TEXTS]


def worker_memory() -> dict[str, int]:
    """Megabytes that each Python worker process holds."""
    held = {}
    for status in Path("/proc").glob("[0-9]*/status"):
        try:
            if b"pyspark.daemon" in (status.parent / "cmdline").read_bytes():
                held[status.parent.name] = int(re.search(r"VmRSS:\s+(\d+)", status.read_text())[1]) >> 10
        except (OSError, TypeError):  # the process ended meanwhile
            continue
    return held


def test_idle_workers_keep_little_memory(spark):
    text = F.expr("array_join(transform(sequence(1, 300), k -> hex(xxhash64(id, k))), ' ')")
    docs = spark.range(0, 6000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), text.alias("text"))
    before = worker_memory()
    assert perplexity.pair_arrays(docs, 32).count() >= 32
    # A new worker needs about 100 MB for its imports.
    assert max(n - before.get(pid, 30) for pid, n in worker_memory().items()) < 160
