"""Hard negatives: for anchors and their positives, the most similar vectors of other labels.

The search is exact.  Anchors and candidates meet in blocks of bounded size,
whatever their labels.  In a block, anchors are clustered by direction, and
the candidates are sorted once for each cluster by an upper bound of their
score with any of its members: a candidate at angle t from the centre has an
angle of at least t - r with a member at most r away from it.  Every member
walks that shared list until the bound of all that follows is below what it has
found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.components import groups
from tabulon.llm.workers import send_package
from tabulon.session import cut_lineage

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90  # percent of the positive's score that a negative has at least and at most
ANCHOR_BLOCK, BLOCK = 2048, 16384
PER_CLUSTER = 24
STEP = 2048  # candidates of a shared list that are scored at once
_NONE = np.iinfo(np.int64).min


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = [np.asarray(v, float) for v in vectors]
    made = np.zeros((len(rows), max(map(len, rows))))
    for i, row in enumerate(rows):
        made[i, : len(row)] = row
    return made


def cluster_directions(units: np.ndarray, turns: int = 4) -> np.ndarray:
    """Numbers of clusters of unit vectors, by a few turns of k-means on their directions."""
    centres = units[:: PER_CLUSTER]
    for _ in range(turns):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    return nearest


def best_scores(anchors: np.ndarray, candidates: np.ndarray, allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
                low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best candidates of every anchor in each of its ranges: (anchor, range, candidate, score) by place.

    ``allowed(a, c)`` tells which candidates ``c`` may count for the anchors ``a``;
    ``low`` and ``high`` (anchor, range) bound 100 times the score.  Of equal
    scores the earlier candidates count.
    """
    width = len(candidates).bit_length()  # a key is the score and, below it, the place
    lengths, sizes = np.linalg.norm(anchors, axis=1), np.linalg.norm(candidates, axis=1)
    units = anchors / np.maximum(lengths, 1e-300)[:, None]
    cluster = cluster_directions(units)
    best = np.full((len(anchors), low.shape[1], most), _NONE)
    for number in np.unique(cluster):
        members = np.flatnonzero(cluster == number)
        centre = units[members].sum(0)
        centre /= max(np.linalg.norm(centre), 1e-300)
        radius = np.arccos(np.clip(units[members] @ centre, -1, 1)).max()
        angles = np.arccos(np.clip(candidates @ centre / np.maximum(sizes, 1e-300), -1, 1))
        # A little more than the bound, so that rounding passes over no candidate.
        bound = sizes * (np.cos(np.maximum(0, angles - radius)) + 1e-6)
        order = np.argsort(-bound, kind="stable")
        for start in range(0, len(order), STEP):
            reach = (lengths[members] * bound[order[start]])[:, None]
            worst = best[members, :, -1]
            done = (worst != _NONE) & ((worst >> width) > reach) | (low[members] > 100 * reach)
            members = members[~done.all(1)]
            if not len(members):
                break
            some = order[start : start + STEP]
            scores = np.rint(anchors[members] @ candidates[some].T).astype(np.int64)
            keys, fits = (scores << width) + (len(candidates) - some), allowed(members, some)
            for r in range(low.shape[1]):
                inside = fits & (100 * scores >= low[members, r, None]) & (100 * scores <= high[members, r, None])
                found = np.concatenate([best[members, r], np.where(inside, keys, _NONE)], 1)
                best[members, r] = -np.sort(-np.partition(found, -most, axis=1)[:, -most:], axis=1)
    anchor, part, place = np.nonzero(best != _NONE)
    keys = best[anchor, part, place]
    return anchor, part, len(candidates) - (keys & ((1 << width) - 1)), keys >> width


def _search(same_label: bool, most: int):
    """A search through blocks: for each anchor and range the best candidates of its own or of other labels."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in groups(batches, ["a_block", "c_block"]):
            ranged = block.low.notna().to_numpy()
            anchors, candidates = block[ranged], block[~ranged].sort_values("vec_id")
            if not len(anchors) or not len(candidates):
                continue
            ids, others = anchors.vec_id.to_numpy(), candidates.vec_id.to_numpy()
            labels, other_labels = anchors.label.to_numpy(), candidates.label.to_numpy()

            def allowed(a: np.ndarray, c: np.ndarray) -> np.ndarray:
                same = labels[a, None] == other_labels[c]
                return same & (ids[a, None] != others[c]) if same_label else ~same

            vectors = _matrix(pd.concat([anchors.vector, candidates.vector]))
            bounds = [np.array([[*v, *[fill] * (POSITIVES - len(v))] for v in column.tolist()], np.int64)
                      for column, fill in ((anchors.low.map(list), 1), (anchors.high.map(list), 0))]
            anchor, part, place, score = best_scores(
                vectors[: len(anchors)], vectors[len(anchors) :], allowed, *bounds, most)
            yield pd.DataFrame({"anchor": anchors.row.to_numpy()[anchor], "part": part.astype(np.int32),
                                "other_id": others[place], "score": score})

    return search


def _nearest(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], same_label: bool, most: int) -> DataFrame:
    """anchor, part, other_id, score and rank of each anchor's best candidates over all blocks."""
    a_blocks, c_blocks = blocks
    number = F.pmod(F.xxhash64("row"), F.lit(a_blocks)), F.pmod(F.xxhash64("row"), F.lit(c_blocks))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    nothing = F.lit(None).cast("array<bigint>")
    kept = ["row", "vec_id", "label", "vector"]
    met = anchors.select(number[0].alias("a_block"), every(c_blocks).alias("c_block"), *kept, "low", "high").unionByName(
        candidates.select(every(a_blocks).alias("a_block"), number[1].alias("c_block"), *kept,
                          nothing.alias("low"), nothing.alias("high")))
    found = met.repartition("a_block", "c_block").sortWithinPartitions("a_block", "c_block").mapInPandas(
        _search(same_label, most), "anchor bigint, part int, other_id bigint, score bigint")
    best = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives, best first.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is the condition that
    anchors meet.  Components count as floor(256 * x), so scores are whole
    numbers that don't depend on the order of addition.  An anchor's positives
    are its 5 best others of the same label, a positive's negatives the 10 best
    of other labels with 30 % to 90 % of its score; equal scores go by vec_id.

    Rows with a null vec_id or label, or with null or non-finite components, take
    no part.  Repeated rows count once; a missing end of a vector counts as
    zeros.  Other columns are not used.
    """
    send_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = cut_lineage(rows.withColumn("row", F.xxhash64("vec_id", "label", "vector")).dropDuplicates(["row"]))
    counted = rows.agg(F.count_if("anchor"), F.count(F.lit(1))).first()
    blocks = max(1, -(-counted[0] // ANCHOR_BLOCK)), max(1, -(-counted[1] // BLOCK))

    chosen = rows.filter("anchor")
    anything = F.array(F.lit(_NONE // 2)), F.array(F.lit(-(_NONE // 2)))
    positives = cut_lineage(_nearest(chosen.withColumns(dict(zip(("low", "high"), anything))), rows, blocks, True, POSITIVES))
    ranges = positives.groupBy("anchor").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores"))
    asking = chosen.join(ranges.withColumnRenamed("anchor", "row"), "row").withColumns({
        "low": F.transform("scores", lambda s: s * LOW), "high": F.transform("scores", lambda s: s * HIGH)})
    negatives = _nearest(asking, rows, blocks, False, NEGATIVES).select(
        "anchor", (F.col("part") + 1).alias("positive"), "rank", F.col("other_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    pairs = positives.select("anchor", F.col("rank").alias("positive"), F.col("other_id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
    names = chosen.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return negatives.join(pairs, ["anchor", "positive"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
