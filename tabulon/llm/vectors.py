"""Near-duplicate embeddings with product quantisation and inverted lists.

A coarse quantiser assigns every unit vector to the list of its nearest
centroid.  What is left after subtracting the centroid is cut into subspaces,
and each is stored as the number of its nearest codeword.  A query reads the
distances from its own residual to all codewords from small tables and adds
them up for every code in a list.  Pairs that may lie within the similarity
bound are compared again on the full vectors.

Both steps keep every pair within the bound.  A list is probed unless the
plane between its centroid and the query's own is farther away than two
similar vectors can be, and the distance to a code may exceed the bound by the
code's own error.  The sample that the quantisers are trained on decides only
how fast the search is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.components import Forest, connected_components, groups
from tabulon.llm.workers import send_package
from tabulon.session import cut_lineage

COSINE = 0.98
SAMPLE_ROWS = 20_000  # vectors that the quantisers are trained on, at most about
SUBSPACES, CODEWORDS = 8, 32
BLOCK = 1000  # vectors of a list, and queries, compared in one group


def unit_vectors(column: pd.Series, dimensions: int) -> np.ndarray:
    """Rows of unit length; short vectors end in zeros, unusable ones are all NaN."""
    out = np.full((len(column), dimensions), np.nan)
    for i, vector in enumerate(column):
        values = np.asarray(vector if vector is not None else [], np.float64)
        largest = np.abs(values).max(initial=0.0)
        if 0 < largest < np.inf:
            values = values / largest
            out[i] = 0.0
            out[i, : len(values)] = values / np.sqrt(values @ values)
    return out


def k_means(points: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centroids; fewer than ``k`` where there are fewer distinct points."""
    random = np.random.default_rng(seed)
    centres = np.unique(points[random.permutation(len(points))[:k]], axis=0)
    for _ in range(rounds):
        nearest = nearest_row(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(centres))
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def nearest_row(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.concatenate([squared_distances(a[i : i + 4096], b).argmin(1) for i in range(0, len(a), 4096)])


class Quantiser:
    """Coarse centroids and the codewords of each subspace of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.dimensions = sample.shape[1]
        self.centres = k_means(sample, lists)
        residuals = sample - self.centres[nearest_row(sample, self.centres)]
        self.cuts = [c for c in np.array_split(np.arange(self.dimensions), SUBSPACES) if len(c)]
        self.words = [k_means(residuals[:, c], CODEWORDS) for c in self.cuts]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and the distance between each vector and what its codes stand for."""
        lists = nearest_row(vectors, self.centres)
        residuals = vectors - self.centres[lists]
        codes = np.stack([nearest_row(residuals[:, c], w) for c, w in zip(self.cuts, self.words)], 1)
        errors = sum(((residuals[:, c] - w[codes[:, i]]) ** 2).sum(1)
                     for i, (c, w) in enumerate(zip(self.cuts, self.words)))
        return lists, codes.astype(np.uint8), np.sqrt(errors)

    def probes(self, vectors: np.ndarray, lists: np.ndarray, reach: float) -> np.ndarray:
        """Which lists may hold vectors within ``reach``, own and later ones only:
        the other vector of a pair finds this one in an earlier list."""
        distances = squared_distances(vectors, self.centres)
        own = distances[np.arange(len(vectors)), lists]
        apart = np.sqrt(squared_distances(self.centres, self.centres))[lists]
        near = distances - own[:, None] <= 2 * reach * apart + 1e-9
        return near & (np.arange(len(self.centres)) >= lists[:, None])

    def distances(self, queries: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """From each query to each code of list ``number``, by table look-up."""
        residuals = queries - self.centres[number]
        total = np.zeros((len(queries), len(codes)))
        for i, (c, w) in enumerate(zip(self.cuts, self.words)):
            total += squared_distances(residuals[:, c], w)[:, codes[:, i]]
        return np.sqrt(total)


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors of each label (``node``: the smallest id, ``copies``)."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(values, lambda x: x != 0)
    return vectors.filter(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors``.

    Two rows are linked when their labels are equal and the cosine of their
    embeddings, in double precision, is at least ``cosine``.  ``n_links``
    counts the rows linked directly, ``component_id`` is the smallest vec_id
    reachable by links, and ``kept`` marks the row that bears it.  Rows with a
    null id or label, or an embedding that is null, empty, zero or holds null or
    non-finite values have no links.  Equal vectors are compared once.
    Embeddings of different lengths compare as if the shorter ended in zeros.
    """
    spark = vectors.sparkSession
    send_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding")
    distinct = cut_lineage(_usable(vectors))
    rows, dimensions = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    if rows:
        share = min(1.0, SAMPLE_ROWS / rows)
        sample = distinct.filter(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
        sample = unit_vectors(sample.select("embedding").toPandas().embedding, dimensions)
    if not rows or not len(sample):
        sample = np.ones((1, dimensions))
    quantiser = Quantiser(sample, int(min(2048, max(4, rows**0.5 / 8))))
    reach = float(np.sqrt(2 - 2 * cosine))
    shared = spark.sparkContext.broadcast(quantiser)  # at most 2048 centroids

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = shared.value
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start : start + 2000]
                units = unit_vectors(part.embedding, dimensions)
                lists, codes, errors = q.encode(units)
                probes = q.probes(units, lists, reach)
                yield pd.DataFrame({
                    "label": part.label.to_numpy(), "node": part.node.to_numpy(), "copies": part.copies.to_numpy(),
                    "list": lists, "codes": [c.tobytes() for c in codes], "error": errors,
                    "unit": [u.tobytes() for u in units], "probes": [np.flatnonzero(p) for p in probes]})

    label = distinct.schema["label"].dataType.simpleString()
    index = cut_lineage(distinct.mapInPandas(
        assign, f"label {label}, node bigint, copies bigint, list int, codes binary, error double, unit binary, "
                "probes array<int>"))
    stored = index.select("label", "list", "node", "copies", "codes", "error", "unit", F.col("list").alias("home"))
    asking = index.select("label", F.explode("probes").alias("list"), "node", "copies",
                          F.lit(None).cast("binary").alias("codes"), "error", "unit", F.col("list").alias("home"))
    # Long lists and many queries are cut into blocks; every block of one meets every block of the other.
    held = stored.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("held"))
    asked = asking.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("asked"))
    blocks = held.join(asked, ["label", "list"])
    def every(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def one(n):
        return F.pmod(F.xxhash64("node"), F.col(n))

    keys = ["label", "list", "part", "turn"]
    columns = ["node", "copies", "codes", "error", "unit", "home"]
    stored = stored.join(blocks, ["label", "list"]).select("label", "list", one("held").alias("part"), every("asked").alias("turn"), *columns)
    asking = asking.join(blocks, ["label", "list"]).select("label", "list", every("held").alias("part"), one("asked").alias("turn"), *columns)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = shared.value
        for group in groups(batches, keys):
            is_query = group.codes.isna().to_numpy()
            number = int(group.list.iat[0])
            mine, theirs = group[is_query], group[~is_query]
            if not len(mine) or not len(theirs):
                continue
            a, b = (np.frombuffer(b"".join(x.unit), np.float64).reshape(len(x), -1) for x in (mine, theirs))
            codes = np.frombuffer(b"".join(theirs.codes), np.uint8).reshape(len(b), -1)
            near = q.distances(a, number, codes) <= reach + theirs.error.to_numpy() + 1e-6
            # Within a list each pair is met from both sides.
            ids, others = mine.node.to_numpy(), theirs.node.to_numpy()
            near &= (mine.home.to_numpy() != number)[:, None] | (ids[:, None] < others)
            i, j = np.nonzero(near)
            close = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 50_000]], b[j[k : k + 50_000]]) >= cosine
                                    for k in range(0, len(i), 50_000)] or [np.empty(0, bool)])
            i, j = i[close], j[close]
            if not len(i):
                continue
            forest = Forest()
            edges = [(x, y, 0) for x, y in zip(ids[i].tolist(), others[j].tolist()) if forest.link(x, y)]
            met = np.bincount(i, theirs.copies.to_numpy()[j], len(ids)), np.bincount(j, mine.copies.to_numpy()[i], len(others))
            counts = [(x, x, int(n)) for nodes, found in zip((ids, others), met) for x, n in zip(nodes.tolist(), found) if n]
            yield pd.DataFrame(edges + counts, columns=["a", "b", "links"])

    found = cut_lineage(stored.unionByName(asking).repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        search, "a bigint, b bigint, links bigint"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = connected_components(found.filter("a != b"))
    result = distinct.select("label", "embedding", "node", "copies").join(links, "node", "left").join(linked, "node", "left")
    result = result.select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    on = F.col("vec_id").isNotNull() & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    component = F.coalesce("component", "vec_id")
    return vectors.join(result, on, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
