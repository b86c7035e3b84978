"""Links between embeddings of high cosine, by products of int8 quantised tiles.

Each vector's quantisation error is known, so a tile product bounds every cosine from
both sides. Only pairs whose bounds leave the answer open are computed in full.

A tile may hold many vectors, since two tiles are compared block by block and only
links are kept. Each vector crosses the network once per tile, so few large tiles keep
the shuffled bytes near the input's size while the comparisons grow with its square.

Rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.components import components
from varejo.llm.storage import stored

LEAST_COSINE = 0.95
#: Vectors of 64 numbers per tile, and into how many tiles of which size smaller tables are cut, to occupy more tasks.
TILE = 1 << 17
LEAST_TILES, LEAST_TILE = 6, 2048
STRIPE, BLOCK = 1024, 2048


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values, their scales, the lengths of the scaled values, and of what is lost."""
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    back = whole * scale[:, None]
    return whole, scale, np.linalg.norm(back, axis=1), np.linalg.norm(unit - back, axis=1)


def close_pairs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows of a, some of b, and a matrix that marks which of these unit vectors are close; together all close pairs."""
    (qa, sa, na, ea), (qb, sb, _, eb) = quantised(a), quantised(b)
    back_a, back_b = ((q * s[:, None].astype(np.float32)) for q, s in ((qa, sa), (qb, sb)))
    for at in range(0, len(a), STRIPE):
        own = slice(at, at + STRIPE)
        least = LEAST_COSINE - ea[own].max() - na[own].max() * eb.max() - 1e-4
        for start in range(0, len(b), BLOCK):
            near = back_a[own] @ back_b[start : start + BLOCK].T
            i = np.flatnonzero(near.max(1) >= least)
            if not len(i):
                continue
            j = np.flatnonzero(near[i].max(0) >= least)
            near, i, j = near[np.ix_(i, j)], i + at, j + start
            slack = ea[i, None] + na[i, None] * eb[j] + 1e-4
            close = near - slack >= LEAST_COSINE
            x, y = np.nonzero((near + slack >= LEAST_COSINE) & ~close)
            for low in range(0, len(x), 1 << 16):
                u, v = x[low : low + (1 << 16)], y[low : low + (1 << 16)]
                close[u, v] = np.einsum("ij,ij->i", a[i[u]], b[j[v]]) >= LEAST_COSINE
            yield i, j, close


def units(vectors: pd.Series, size: int) -> np.ndarray:
    """Stored vectors of single or double precision as rows of length 1, in double precision."""
    x = np.stack([np.frombuffer(v, f"<f{len(v) // size}") for v in vectors]).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x


def compare_tiles(key: tuple[int, int, int], rows: pd.DataFrame) -> pd.DataFrame:
    """Links of two tiles: per row a vector, its number of links, and a vector that it reaches by them.

    key: the vectors' length and the two tiles' numbers, equal for a tile with itself. A
    tile may hold no vector of that length. Vectors may have several rows; their numbers
    add up, and the rows join the same vectors as all links do.
    """
    size, low, high = key
    ids, tile = rows.vec_id.to_numpy(), rows.tile.to_numpy()
    left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    if not len(left) or not len(right):
        return pd.DataFrame({"vec_id": ids[:0], "n": ids[:0], "least": ids[:0]})
    unit = [units(rows.vector.iloc[side], size) for side in ((left,) if low == high else (left, right))]
    count, least, most, moves = np.zeros(len(ids), np.int64), ids.copy(), np.iinfo(np.int64).max, []
    for i, j, close in close_pairs(unit[0], unit[-1]):
        if low == high:
            close &= i[:, None] != j
        if not close.any():
            continue
        a, b = left[i], right[j]
        count[a] += close.sum(1)
        if low != high:
            count[b] += close.sum(0)
        both = np.union1d(a, b)
        before = least[both]
        while True:
            now = least[both]
            least[a] = np.minimum(least[a], np.where(close, least[b], most).min(1))
            least[b] = np.minimum(least[b], np.where(close, least[a, None], most).min(0))
            if (least[both] == now).all():
                break
        moved = both[least[both] != before]
        moves.append(pd.DataFrame({"vec_id": ids[moved], "n": 0, "least": least[moved]}))
    return pd.concat([pd.DataFrame({"vec_id": ids, "n": count, "least": least})[count > 0], *moves])


def tile_count(vectors: int, numbers: int) -> int:
    """Into how many tiles to cut vectors that hold so many numbers; each vector is sent once per tile."""
    return max(max(vectors, numbers // 64) // TILE + 1, min(LEAST_TILES, vectors // LEAST_TILE + 1))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of vec_id and embedding.

    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, and so do vectors of different lengths. All pairs of tiles are compared:
    the comparisons grow with the square of the number of vectors.
    """

    def usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, x in zip(batch.vec_id, batch.embedding):
                x = np.array([] if x is None else x, np.float64)
                if len(x) and np.isfinite(x).all() and x.any():
                    with np.errstate(over="ignore"):
                        single = x.astype("<f4")
                    rows.append((vec_id, len(x), (single if (single == x).all() else x).tobytes()))
            yield pd.DataFrame(rows, columns=["vec_id", "size", "vector"])

    known = stored(vectors.select("vec_id", "embedding").filter("vec_id is not null").mapInPandas(usable, "vec_id long, size int, vector binary"), "vectors")
    n, numbers = known.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    tiles = tile_count(n, numbers)
    tiled = known.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    found = stored(paired.groupBy("size", "low", "high").applyInPandas(compare_tiles, "vec_id long, n long, least long"), "close")
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    out = vectors.select("vec_id").filter("vec_id is not null").join(counts, "vec_id", "left").join(joined, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_vectors_of_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates over the whole embeddings table."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
