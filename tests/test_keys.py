"""Surrogate keys: unique, gapless, above the base, in order, whatever the partitioning."""

from __future__ import annotations

import random

from varejo.operators.products import assign_surrogate_keys


def _rows(n, seed=7):
    rnd = random.Random(seed)
    words = ["AGUA", "CERV", "SUCO", "ÁGUA", "chá", "Z", ""]
    seen = set()
    while len(seen) < n:
        seen.add(tuple(rnd.choice(words) + str(rnd.randint(0, 40)) if rnd.random() > 0.05 else None for _ in range(4)))
    return sorted(seen, key=repr)


def _expected(rows, base):
    def key(r):
        return tuple((v is not None, v.encode("utf-8") if v is not None else b"") for v in r)
    return {r: base + i + 1 for i, r in enumerate(sorted(rows, key=key))}


def test_keys_match_a_global_ranking_for_any_partitioning(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, "prod string, marca string, fabr string, tamanho string")
    expected = _expected(rows, 1000)
    for parts in (1, 3, 16):
        got = assign_surrogate_keys(df.repartition(parts), ["prod", "marca", "fabr", "tamanho"], 1000, partitions=parts)
        got_map = {tuple(r[:4]): r[4] for r in got.collect()}
        assert got_map == expected


def test_empty_input_and_zero_base(spark):
    df = spark.createDataFrame([], "prod string, marca string, fabr string, tamanho string")
    assert assign_surrogate_keys(df, ["prod", "marca", "fabr", "tamanho"], 0).count() == 0
    one = spark.createDataFrame([("A", "", "", "")], "prod string, marca string, fabr string, tamanho string")
    assert assign_surrogate_keys(one, ["prod", "marca", "fabr", "tamanho"], 0).collect()[0].chave_produto == 1
