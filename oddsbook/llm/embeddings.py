"""Near-duplicate vectors by product quantisation.

Vectors are spread over coarse inverted lists. What a list's centre leaves over
is cut into subspaces and stored as one code for each. A vector searches the
lists nearest to it: a table of distances from it to every code gives the
distance to each stored vector by a few additions, and all that could be close
enough are checked by their exact cosine. Equal vectors are searched once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.llm.components import connected_components
from oddsbook.session import stage

MIN_COSINE = 0.95
MAX_TRAINING_VECTORS = 20_000  # for centres and codes only; every vector is stored and searched
PROBES = 12
_VECTORS_PER_LIST = 1000
_MAX_LISTS = 4096
_SUBSPACES = 8
_CODES = 64
_BLOCK_ROWS = 4096  # stored or searching vectors of a list that meet in one task

LINKS = "node long, n_links long, other long"


@dataclass
class Quantiser:
    """Centres of the inverted lists, and the codes of each subspace of what is left over."""

    centres: np.ndarray
    codes: np.ndarray  # subspace, code, dimension

    def nearest(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each vector, the nearest first."""
        far = (self.centres ** 2).sum(1) - 2 * x @ self.centres.T
        n = min(n, len(self.centres))
        found = np.argpartition(far, n - 1, axis=1)[:, :n] if n < far.shape[1] else np.argsort(far, axis=1)
        return np.take_along_axis(found, np.take_along_axis(far, found, 1).argsort(1), 1)

    def encode(self, rest: np.ndarray) -> np.ndarray:
        parts = np.stack(np.split(_padded(rest), _SUBSPACES, axis=1))
        far = (self.codes ** 2).sum(2)[:, None, :] - 2 * parts @ self.codes.transpose(0, 2, 1)
        return far.argmin(2).T.astype(np.uint8)

    def decode(self, codes: np.ndarray, size: int) -> np.ndarray:
        return np.concatenate([self.codes[s][codes[:, s]] for s in range(_SUBSPACES)], 1)[:, :size]

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances from every row of ``rest`` to every coded vector, by table look-up."""
        parts = np.stack(np.split(_padded(rest), _SUBSPACES, axis=1))
        tables = ((parts ** 2).sum(2)[:, :, None] + (self.codes ** 2).sum(2)[:, None, :]
                  - 2 * parts @ self.codes.transpose(0, 2, 1)).astype(np.float32)
        total = np.zeros((len(rest), len(codes)), np.float32)
        for table, code in zip(tables, codes.T):
            total += table.take(code, axis=1)
        return total


def _padded(x: np.ndarray) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, -x.shape[1] % _SUBSPACES)))


def _means(x: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of ``x``."""
    centres = x[np.random.default_rng(0).choice(len(x), n, replace=len(x) < n)]
    for _ in range(rounds):
        own = ((centres ** 2).sum(1) - 2 * x @ centres.T).argmin(1)
        size = np.bincount(own, minlength=n)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def train(sample: np.ndarray, n_lists: int) -> Quantiser:
    """Fit centres and codes to unit vectors."""
    found = Quantiser(_means(sample, n_lists), None)
    rest = sample - found.centres[found.nearest(sample, 1)[:, 0]]
    found.codes = np.stack([_means(part, _CODES) for part in np.split(_padded(rest), _SUBSPACES, axis=1)])
    return found


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _blocks(vectors: DataFrame, model: Quantiser, probes: int) -> DataFrame:
    """(list, node, weight, vector, stored): each vector where it is stored, and where it searches."""
    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = _rows(batch.column(2))
            lists = model.nearest(x / np.linalg.norm(x, axis=1, keepdims=True), probes)
            at = np.concatenate([np.arange(len(x)), np.repeat(np.arange(len(x)), lists.shape[1])])
            rows = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([lists[:, 0], lists.ravel()]).astype(np.int32)), *rows.columns,
                 pa.array(np.arange(len(at)) < len(x))], names=["list", "node", "weight", "vector", "stored"])

    return vectors.select("node", "weight", "vector").mapInArrow(
        run, "list int, node long, weight long, vector array<double>, stored boolean")


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect as much as all pairs of ``a`` and ``b`` do, at most one for each node."""
    parent: dict[int, int] = {}

    def root(x):
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := root(x)) != (q := root(y)):
            parent[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def _searcher(model: Quantiser, min_cosine: float):
    """Links between the searching and the stored vectors of one block of a list."""
    reach = np.sqrt(2 - 2 * min_cosine)

    def run(key, searching: pa.Table, stored: pa.Table) -> pa.Table:
        nodes, counts, others = [], [], []
        if len(searching) and len(stored):
            names = searching.column("node").to_numpy(), stored.column("stored_node").to_numpy()
            weight = stored.column("stored_weight").to_numpy()
            x, y = (_rows(c.combine_chunks()) for c in (searching.column("vector"), stored.column("stored_vector")))
            x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
            centre = model.centres[key[0].as_py()]
            codes = model.encode(y - centre)
            off = np.linalg.norm(y - centre - model.decode(codes, y.shape[1]), axis=1)  # how far a code is from its vector
            found = []
            for i in range(0, len(x), 256):
                near = model.distances(x[i:i + 256] - centre, codes) <= (reach + off + 1e-3) ** 2
                a, b = np.nonzero(near)
                exact = np.concatenate([np.einsum("ij,ij->i", x[i + a[j:j + 65536]], y[b[j:j + 65536]])
                                        for j in range(0, len(a), 65536)] or [np.zeros(0)])
                hit = (exact >= min_cosine) & (names[0][i + a] != names[1][b])
                found.append((i + a[hit], b[hit]))
            a, b = (np.concatenate(side) for side in zip(*found))
            n_links = np.bincount(a, weight[b], len(x)).astype(np.int64)
            linked = np.flatnonzero(n_links)
            forest = _forest(names[0][a], names[1][b])
            nodes = names[0][linked].tolist() + [p for p, _ in forest]
            counts = n_links[linked].tolist() + [0] * len(forest)
            others = [None] * len(linked) + [q for _, q in forest]
        return pa.table({"node": pa.array(nodes, pa.int64()), "n_links": pa.array(counts, pa.int64()),
                         "other": pa.array(others, pa.int64())})

    return run


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, probes: int = PROBES) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding).

    Vectors link at a cosine of ``min_cosine`` or more in double precision.
    ``n_links`` counts a vector's direct links, ``component_id`` is the smallest
    vec_id reachable. Null and zero vectors, those with a null or non-finite
    component, and those not of the usual length link with nothing. Equal
    vectors link with each other, also under one id. Rows without ``vec_id`` link
    with nothing, too. Every row gives a row; other columns are not used.
    """
    spark = vectors.sparkSession
    v = F.transform("embedding", lambda x: x.cast("double"))
    sound = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(v, lambda x: x != 0))
    # Squares of very small or large components leave the range of doubles; a power of two brings them back exactly.
    largest = F.array_max(F.transform(v, F.abs))
    scale = F.pow(F.lit(2.0), F.least(-F.floor(F.log2(largest)), F.lit(1000)))
    scaled = F.when(largest.between(1e-100, 1e100), v).otherwise(F.transform(v, lambda x: x * scale))
    rows = stage(spark, vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                       F.when(sound & F.col("vec_id").isNotNull(), scaled).alias("vector")), "vectors")
    usual = (rows.where("vector is not null").groupBy(F.size("vector").alias("size")).count()
             .orderBy(F.desc("count"), "size").first())
    is_usual = F.col("vector").isNotNull() & (F.size("vector") == (usual["size"] if usual else -1))
    alone = rows.where(~is_usual).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if usual is None:
        return alone
    distinct = stage(spark, rows.where(is_usual).groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight")), "distinct-vectors")
    n = distinct.count()
    part = min(1.0, 1.2 * MAX_TRAINING_VECTORS / n)
    sample = np.array([r["vector"] for r in distinct.select("vector").sample(part, seed=1)
                      .limit(MAX_TRAINING_VECTORS).collect()] or [distinct.first()["vector"]])
    model = train(sample / np.linalg.norm(sample, axis=1, keepdims=True),
                  int(min(_MAX_LISTS, max(1, n // _VECTORS_PER_LIST))))

    placed = stage(spark, _blocks(distinct, model, probes), "inverted-lists")
    # A list with many rows is cut into blocks; every searching block meets every stored one.
    counts = placed.groupBy("list").agg(
        F.ceil(F.count_if("stored") / _BLOCK_ROWS).cast("int").alias("stored_blocks"),
        F.ceil(F.count_if(~F.col("stored")) / _BLOCK_ROWS).cast("int").alias("search_blocks"))
    placed = placed.join(counts, "list")
    spread = F.xxhash64("node")

    def blocks(own: str, other: str, first: bool):
        mine = F.pmod(spread, F.greatest(own, F.lit(1))).cast("int")
        theirs = F.explode(F.sequence(F.lit(0), F.greatest(other, F.lit(1)) - 1))
        return [mine, theirs] if first else [theirs, mine]

    searching = placed.where("not stored").select(
        "list", *[c.alias(n) for n, c in zip("st", blocks("search_blocks", "stored_blocks", True))], "node", "vector")
    stored = placed.where("stored").select(
        F.col("list").alias("at"), *[c.alias(f"at_{i}") for i, c in enumerate(
            blocks("stored_blocks", "search_blocks", False))],
        F.col("node").alias("stored_node"), F.col("weight").alias("stored_weight"), F.col("vector").alias("stored_vector"))
    links = stage(spark, searching.groupBy("list", "s", "t").cogroup(stored.groupBy("at", "at_0", "at_1")).applyInArrow(
        _searcher(model, min_cosine), LINKS), "vector-links")

    groups = connected_components(links.where("other is not null").select("node", "other"))
    totals = links.groupBy("node").agg(F.sum("n_links").alias("found"))
    result = (distinct.join(totals, "node", "left").join(groups, "node", "left")
              .select("vector", (F.coalesce("found", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    return (rows.where(is_usual).join(result, "vector").select("vec_id", "n_links", "component_id")
            .union(alone))
