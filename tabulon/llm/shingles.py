"""Near-duplicate documents: an exact Jaccard join over word shingles.

Candidates come from PartEnum signatures.  Sets of similar size (one size
band) have the whole feature domain cut into the same number of parts, and a
signature is one part together with all of a set's features in it.  Two sets
that differ in few features agree on the parts that hold none of the
differences, so they share signatures.  A set that is close to the next band
gets that band's signatures too.  For sets of at most seven features every
feature is a part of its own, and the signatures are all subsets that leave
out at most one.

For larger sets the parts are drawn by hashing.  The number of signatures is
such that two sets at the similarity bound miss each other with a chance of
about one in a billion, and more similar ones far less often.

A large group of near copies costs work in proportion to its size.  Its sets
are first linked to one another through a few leading signatures; the lists of
all signatures then only look for links between what is still apart.  Links
are settled on full shingle sets in the same order: each set is compared with
the one that it was linked to, and only sets that this leaves in different
components meet in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.components import Forest, connected_components, groups
from tabulon.llm.workers import freeing_memory, send_package
from tabulon.operators.sieve import split_by_keys
from tabulon.session import cut_lineage, run_dir

WORDS = 5
PERCENT = 75
SMALL = 7  # largest set whose features are parts of their own
SIGNATURES = 96
PER_PART = 2.4  # features of the smallest set of a band in one part
SHORT_LIST = 8  # longest signature list that is compared side by side with others
LIST_BLOCK = 4096  # sets of a signature's list compared with one another in one group
# Sketches: bits of 256 that may differ, and the smallest set they are used for.  Similar sets differ in 44 bits
# (standard deviation 6), unrelated ones in 128 (8), so that a long list of unrelated sets yields hardly any links.
SKETCH_BITS, SKETCHED = 86, 20
SKETCH = ["s1", "s2", "s3", "s4"]
BLOCK = 512  # sets compared with one another in one group
LEADS, LEAD_TURNS = 2, 3  # leading signatures of a set: the least under each of a few orders

_U = np.uint64
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(32))


class WordHashes(dict):
    """64-bit hashes of words, remembered while they fit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of five words.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    if len(h) < WORDS:
        return _mix((h * _FACTORS[: len(h)]).sum(keepdims=True) + _U(len(h)))
    n = len(h) - WORDS + 1
    total = h[:n] * _FACTORS[0]
    for i in range(1, WORDS):
        total += h[i : n + i] * _FACTORS[i]
    return np.unique(_mix(total))


def signatures(features: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set of feature hashes."""
    n = len(features)
    if not n:
        return features
    found = []
    if n <= SMALL:
        total = _mix(features ^ _U(1)).sum(keepdims=True)
        found.append(_mix(total))
        if n > 3:  # a set of four or more may differ in one feature
            found.append(_mix(total - _mix(features ^ _U(1))))
    band = max(0, int(np.log2(n / (SMALL + 1)))) if n > SMALL else -1
    least = (SMALL + 1) << (band + 1)
    bands = [band] * (band >= 0) + [band + 1] * (100 * n >= PERCENT * least)
    for b in bands:
        parts = max(3, round(((SMALL + 1) << b) / PER_PART))
        for turn in range(-(-SIGNATURES // parts)):
            z = _mix(features + _U(b << 32 | turn << 8 | 7))
            part = (z >> _U(20)) % _U(parts)
            if parts > SIGNATURES:
                z, part = z[part < SIGNATURES], part[part < SIGNATURES]
            order = np.argsort(part, kind="stable")
            part = part[order]
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            held = np.diff(np.append(starts, len(part)))
            if not len(part):
                continue
            sums = np.add.reduceat(_mix(z[order]), starts)
            # A part with a single feature says too little: a passage that many texts quote fills it.
            keep = held > 1
            found.append(_mix(sums[keep] ^ (part[starts][keep] << _U(16) | _U(b << 8 | turn))))
    return np.concatenate(found)


def sketch(features: np.ndarray) -> np.ndarray:
    """256 bits of which similar sets share most: for each bit, what most features have."""
    ones = np.zeros(64 * len(SKETCH), np.int64)
    for start in range(0, len(features), 100_000):
        words = [features[start : start + 100_000]]
        while len(words) < len(SKETCH):
            words.append(_mix(words[-1]))
        bits = np.unpackbits(np.stack(words, 1).view(np.uint8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(features)).view(np.int64)


@freeing_memory
def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: set[int] = set()  # copies need no signatures again
    blank = [0] * len(SKETCH)
    with np.errstate(over="ignore"):
        for docs in batches:
            for start in range(0, len(docs), 1000):
                rows = []
                for *ids, text in docs.iloc[start : start + 1000].itertuples(index=False, name=None):
                    features = shingle_set(text)
                    if not len(features):
                        rows.append((*ids, 0, None, *blank, None, None))
                        continue
                    node = (_mix(features ^ _U(3)).sum(keepdims=True) + _U(len(features))).view(np.int64)[0]
                    if node in seen:
                        rows.append((*ids, len(features), node, *blank, None, None))
                        continue
                    seen.add(node)
                    found = signatures(features)
                    leads = np.concatenate([np.sort(found * _FACTORS[turn])[:LEADS] for turn in range(LEAD_TURNS)])
                    rows.append((*ids, len(features), node, *sketch(features), leads.view(np.int64), found.view(np.int64)))
                made = pd.DataFrame(rows, columns=["row", "doc_id", "n", "node", *SKETCH, "leads", "signatures"])
                yield made.astype({"node": "Int64"})
            if len(seen) > 1_000_000:
                seen.clear()
    _hashes.clear()  # Python workers live on after the task


def _close_to_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (a, b) of each text to the first one of its group (a, part), where they are similar."""
    group, first = None, None
    with np.errstate(over="ignore"):
        for batch in batches:
            found = []
            for a, part, node, text in zip(batch.a.tolist(), batch.part.tolist(), batch.node.tolist(), batch.text):
                features = shingle_set(text)
                if (a, part) != group:
                    group, first = (a, part), features
                    continue
                shared = len(np.intersect1d(first, features, assume_unique=True))
                if 100 * shared >= PERCENT * (len(first) + len(features) - shared):
                    found.append((a, node))
            yield pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect the components with similar sets in each ``meeting``."""
    found: list[tuple[int, int]] = []
    with np.errstate(over="ignore"):
        for group in groups(batches, ["meeting"]):
            group = group.sort_values(["large", "component"])
            sets = [shingle_set(text) for text in group.text]
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            names, ids = np.unique(np.concatenate(sets), return_inverse=True)
            parts, forest = group.component.to_numpy(), Forest()
            holds = np.zeros(len(names), np.int32)
            # From here on all sets belong to one component.
            last = len(parts) - int((parts[::-1] != parts[-1]).argmax() or len(parts))
            for i in range(last):
                own = ids[starts[i] : starts[i] + sizes[i]]
                holds[own] = 1
                shared = np.add.reduceat(holds[ids[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
                holds[own] = 0
                close = 100 * shared >= PERCENT * (sizes[i] + sizes[i + 1 :] - shared)
                for other in np.unique(parts[i + 1 :][close & (parts[i + 1 :] != parts[i])]).tolist():
                    if forest.link(int(parts[i]), other):
                        found.append((int(parts[i]), other))
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
    yield pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])


def _alike(rows: np.ndarray, a, b) -> np.ndarray:
    """Whether sizes and sketches of the rows ``a`` and ``b`` (list, cluster, n, sketch) allow similar sets."""
    small, large = np.minimum(rows[a, 2], rows[b, 2]), np.maximum(rows[a, 2], rows[b, 2])
    differing = np.bitwise_count((rows[a, 3:] ^ rows[b, 3:]).view(np.uint64)).sum(-1)
    return (100 * small >= PERCENT * large) & ((small < SKETCHED) | (differing <= SKETCH_BITS))


def _whole_lists(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The rows of a stream sorted by list, cut between lists only."""
    waiting = np.empty((0, 3 + len(SKETCH)), np.int64)
    for batch in batches:
        rows = np.concatenate([waiting, batch.to_numpy(np.int64)])
        cut = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
        yield rows[:cut]
        waiting = rows[cut:]
    yield waiting


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect the clusters with alike sets in each list."""
    forest = Forest()
    for rows in _whole_lists(batches):
        starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[:1, 0] - 1))
        lengths = np.diff(np.append(starts, len(rows)))
        pairs = [np.empty((0, 2), np.int64)]
        # Short lists are compared side by side, each set with the ones after it.
        short = np.flatnonzero(np.repeat(lengths <= SHORT_LIST, lengths))
        for apart in range(1, SHORT_LIST):
            a, b = short[:-apart], short[apart:]
            same = (rows[a, 0] == rows[b, 0]) & (rows[a, 1] != rows[b, 1])
            a, b = a[same], b[same]
            fits = _alike(rows, a, b)
            pairs.append(np.stack([a[fits], b[fits]], 1))
        # In a longer one, clusters that were reached are compared with all that were not.
        for start, length in zip(starts[lengths > SHORT_LIST], lengths[lengths > SHORT_LIST]):
            left = np.arange(start, start + length)
            reached = left[:0]
            while len(left):
                if not len(reached):
                    own = rows[left, 1] == rows[left[0], 1]
                    reached, left = left[own], left[~own]
                some, reached = reached[:256], reached[256:]
                fits = _alike(rows, some[:, None], left[None])
                new = fits.any(0)
                if new.any():
                    pairs.append(np.stack([some[fits.argmax(0)[new]], left[new]], 1))
                    new = np.isin(rows[left, 1], rows[left[new], 1])
                    reached, left = np.concatenate([reached, left[new]]), left[~new]
        links = np.unique(rows[np.concatenate(pairs), 1], axis=0)
        found = [pair for pair in links.tolist() if forest.link(*pair)]
        yield pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])
        if len(forest.parent) > 500_000:
            forest = Forest()


def leading_links(described: DataFrame) -> DataFrame:
    """Links (a, b) of sets b to a set a that shares a leading signature and looks similar.

    Every set takes a few signatures to the front, most of which its near
    copies have in front too.  It is linked to the first set of each of their
    lists, so there are at most as many links as leading signatures.
    """
    one = F.struct("node", "n", *SKETCH)
    listed = described.filter("leads is not null").select(F.explode("leads").alias("lead"), one.alias("b")).distinct()
    firsts = listed.groupBy("lead").agg(F.min("b").alias("a"), F.max("b.node").alias("last")).filter("a.node < last")
    differing = sum((F.bit_count(F.expr(f"a.{s} ^ b.{s}")) for s in SKETCH), F.lit(0))
    small, large = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    alike = (100 * small >= PERCENT * large) & ((small < SKETCHED) | (differing <= SKETCH_BITS))
    return listed.join(firsts, "lead").filter(F.col("a.node") != F.col("b.node")).filter(alike).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def candidate_links(described: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (a, b) that connect the clusters of all sets that share a signature and look similar.

    ``clusters`` (node, cluster) holds what is connected already; every other
    set is a cluster of its own.  Every set of a signature's list is compared
    with those of other clusters, long lists in blocks that meet pairwise.
    Only links between clusters not connected yet are returned, so they grow
    with the clusters and not with the square of a list.
    """
    sets = described.filter("signatures is not null")
    # Nearly all lists hold one cluster only: sketches join those that are left.
    listed = sets.select("node", "signatures").join(clusters, "node", "left").select(
        F.explode("signatures").alias("signature"), "node", "cluster")
    listed = listed.repartition("signature").distinct()
    whole, cluster = Window.partitionBy("signature"), F.coalesce("cluster", "node")
    listed = listed.withColumns({
        "blocks": F.ceil(F.count(F.lit(1)).over(whole) / LIST_BLOCK),
        "several": F.min(cluster).over(whole) < F.max(cluster).over(whole),
    }).filter("several").withColumn("cluster", cluster)
    listed = listed.join(sets.select("node", "n", *SKETCH).dropDuplicates(["node"]), "node")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = listed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = placed.select(F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other")).alias("list"),
                        "cluster", "n", *SKETCH)
    return met.repartition("list").sortWithinPartitions("list").mapInPandas(_meet, "a bigint, b bigint")


def _verified(texts: DataFrame, stars: DataFrame) -> DataFrame:
    """The links (a, b) of ``stars`` whose sets are similar; each text b is read once.

    A set a with many links is sent to several tasks.
    """
    parts = stars.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    outer = stars.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), F.col("b").alias("node"))
    centres = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("node"))
    rows = outer.unionByName(centres).join(texts.select("node", "text"), "node")
    rows = rows.select("a", "part", "node", "text", (F.col("a") != F.col("node")).alias("outer"))
    rows = rows.repartition("a", "part").sortWithinPartitions("a", "part", "outer")
    return rows.mapInPandas(_close_to_first, "a bigint, b bigint")


def _meetings(members: DataFrame) -> DataFrame:
    """Where the sets of each cluster meet all those of its other components: meeting, node, component, large.

    ``members`` has cluster, node and component.  Large components are cut into
    blocks of their own, which never meet one another; all small ones of a
    cluster share blocks.
    """
    sizes = members.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumn("large", F.col("size") >= BLOCK)
    owner = F.when(F.col("large"), F.col("component"))
    totals = sizes.groupBy("cluster", owner.alias("owner")).agg(F.ceil(F.sum("size") / BLOCK).alias("blocks"))
    several = sizes.groupBy("cluster").agg(F.count(F.lit(1)).alias("components")).filter("components > 1")
    totals = cut_lineage(totals.join(several, "cluster", "left_semi"))
    blocks = totals.select("cluster", "owner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    blocks = blocks.withColumn("id", F.xxhash64("cluster", "owner", "block"))
    other = blocks.select("cluster", F.col("owner").alias("owner2"), F.col("id").alias("id2"))
    meet = blocks.join(other, "cluster").filter(
        (F.col("id") <= F.col("id2")) & (F.col("owner").isNull() | F.col("owner2").isNull() | (F.col("owner") != F.col("owner2"))))
    meet = meet.select(F.xxhash64("id", "id2").alias("meeting"), F.explode(F.array_distinct(F.array("id", "id2"))).alias("id"))
    placed = members.join(sizes, ["cluster", "component"]).withColumn("owner", owner)
    placed = placed.join(totals.withColumnRenamed("owner", "_owner").withColumnRenamed("cluster", "_cluster"),
                         (F.col("cluster") == F.col("_cluster")) & F.col("owner").eqNullSafe(F.col("_owner")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return placed.select("node", "component", "large", F.xxhash64("cluster", "owner", block).alias("id")).join(meet, "id").drop("id")


def _row_key():
    """Names a row by its id and text, so that null and repeated ids do no harm."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text"))


def _first(row: str, doc: str):
    """The row with the smallest id; any one row where all ids are null."""
    return F.coalesce(F.min_by(row, doc), F.min(row))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked when their sets share at least three quarters of
    their union; ``component_id`` is the smallest ``doc_id`` reachable by
    links, null where none of them has an id.  A null or empty text has no
    shingles and is linked with nothing.  Texts with equal sets are handled as
    one; a repeated row gives a repeated result.  Columns other than doc_id and
    text are not used.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    The one with the smallest id stays.  Documents without words are no
    duplicates of one another.  Of rows equal in id and text one stays.
    """
    found = cut_lineage(_grouped(docs).groupBy(F.col("row").alias("_row")).agg(
        F.max(F.expr("row = first_row")).alias("kept"), F.count(F.lit(1)).alias("copies")))
    # Texts without a duplicate stay in place.
    touched = found.filter("copies > 1 or not kept").select(F.xxhash64("_row").alias("key"))
    alone, others = split_by_keys(docs.withColumn("_row", _row_key()), ["_row"], touched)
    others = others.join(found.filter("kept"), "_row", "left_semi").dropDuplicates(["_row"])
    return alone.unionByName(others).select(*[F.col(f"`{c}`") for c in docs.columns])


def _grouped(docs: DataFrame) -> DataFrame:
    """The columns of near_duplicates, with each row's key and that of its group's first row."""
    spark = docs.sparkSession
    send_package(spark)
    docs = docs.select(_row_key().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    path = run_dir(spark, "near_duplicates")
    # Ids pass through Python as text: beside a null, pandas would make floats of them.
    docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _describe,
        "row bigint, doc_id string, n bigint, node bigint, " + "".join(f"{s} bigint, " for s in SKETCH)
        + "leads array<bigint>, signatures array<bigint>",
    ).withColumn("doc_id", F.col("doc_id").cast("bigint")).write.parquet(f"{path}/sets")
    described = spark.read.parquet(f"{path}/sets")
    nodes = described.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc"), _first("row", "doc_id").alias("row"))
    nodes = cut_lineage(nodes)

    # Clusters of sets that may be similar: first through a few signatures, then through all.
    stars = cut_lineage(leading_links(described))
    near = connected_components(stars).withColumnRenamed("component", "cluster")
    wider = connected_components(candidate_links(described, near)).select(F.col("node").alias("cluster"), "component")
    alone = wider.select(F.col("cluster").alias("node"), "cluster").join(near, "node", "left_anti")
    clusters = near.unionByName(alone).join(wider, "cluster", "left").select(
        "node", F.coalesce("component", "cluster").alias("cluster"))
    clusters = cut_lineage(clusters.join(nodes.select("node", "row"), "node"))
    _, clustered = split_by_keys(docs, ["row"], clusters.select(F.xxhash64("row").alias("key")))  # other texts stay in place
    clustered.join(clusters, "row").select("cluster", "node", "text").dropDuplicates(
        ["node"]).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    # Most sets of a cluster are similar to the set they were linked to; what that leaves apart meets in blocks.
    links = cut_lineage(_verified(texts, stars.groupBy("b").agg(F.min("a").alias("a"))))
    members = texts.select("cluster", "node").join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    met = _meetings(members).join(texts.select("node", "text"), "node").select("meeting", "component", "large", "text")
    more = met.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(_links, "a bigint, b bigint")
    linked = connected_components(links.unionByName(more))

    found = nodes.select("node", "doc", "row").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = found.groupBy("component").agg(
        F.min("doc").alias("_smallest"), _first("row", "doc").alias("_first"))
    found = found.join(smallest, "component").select("node", "_smallest", "_first")
    return described.select("row", "doc_id", F.col("n").alias("n_shingles"), "node").join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("_smallest", "doc_id").alias("component_id"),
        "row", F.coalesce("_first", "row").alias("first_row"))
