"""Approximate nearest neighbours by largest inner product, with a hierarchical k-means tree.

The first levels of the tree are fitted on at most ``FITTED_VECTORS`` vectors.
Every vector is filed under a leaf, and leaves that hold too many are split
again, each by vectors of its own, so leaves grow in number with the table. A
query walks the tree best branch first: a priority queue holds the branches not
yet taken, and leaves are visited until the calibrated number is reached. That
number is the smallest with which calibration queries find ``RECALL`` of their
true neighbours among all vectors.

Neighbouring leaves are searched together: a part holds about ``PART_VECTORS``
vectors, is sent each query once, and multiplies the vectors of a leaf with all
queries that visit it. Of equal vectors only those with the smallest ids can be
among the nearest, so a vector that fills a third of the table costs no more than
a rare one.

Broadcast bound: the tree has about ``MAX_LEAVES`` leaves at most; beyond that, leaves
hold more vectors.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from curbside.llm.scratch import Scratch, stored

NEIGHBOURS = 20
QUERY_EVERY = 20
RECALL = 0.97
FITTED_VECTORS = 20_000
CALIBRATION_QUERIES = 100
BRANCHES = 8
LEAF_VECTORS = 50
LEAF_ROWS = 256
MAX_LEAVES = 1 << 16
PART_VECTORS = 8_192
PART_QUERIES = 4_096

_FOUND = "query_id long, vec_id long, score double"
_BLOCK = 256


class Tree:
    """Nested k-means clusters; each node keeps its centre and the largest distance of a fitted vector from it."""

    def __init__(self, vectors: np.ndarray, leaf_vectors: int = LEAF_VECTORS, seed: int = 1):
        self._random = np.random.RandomState(seed)
        centres, self.radii, self.children = [], [], []
        self._grow(vectors, max(leaf_vectors, BRANCHES), centres)
        self.centres = np.array(centres, np.float32)
        self._number()

    def _grow(self, vectors: np.ndarray, leaf_vectors: int, centres: list[np.ndarray]) -> int:
        node, centre = len(centres), vectors.mean(axis=0)
        centres.append(centre)
        self.radii.append(float(np.sqrt(((vectors - centre) ** 2).sum(axis=1).max())))
        self.children.append([])
        parts = self._split(vectors) if len(vectors) > leaf_vectors and self.radii[node] > 0 else []
        if len(parts) > 1:
            self.children[node] = [self._grow(p, leaf_vectors, centres) for p in parts]
        return node

    def _split(self, vectors: np.ndarray) -> list[np.ndarray]:
        centres = vectors[self._random.choice(len(vectors), BRANCHES, replace=False)]
        for _ in range(12):
            near = _closest(vectors, centres)
            centres = np.array([vectors[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(BRANCHES)])
        near = _closest(vectors, centres)
        return [vectors[near == k] for k in range(BRANCHES) if (near == k).any()]

    def _number(self) -> None:
        """Number the leaves from left to right, so that neighbours have neighbouring numbers."""
        self.leaf, todo, self.leaves = [-1] * len(self.children), [0], 0
        while todo:
            node = todo.pop()
            todo += reversed(self.children[node])
            if not self.children[node]:
                self.leaf[node] = self.leaves
                self.leaves += 1

    def graft(self, subtrees: dict[int, Tree]) -> None:
        """Put a tree in the place of each of these leaves."""
        places = {leaf: node for node, leaf in enumerate(self.leaf) if leaf >= 0}
        centres = [self.centres]
        for leaf, tree in subtrees.items():
            moved = len(self.children) - 1
            self.children[places[leaf]] = [c + moved for c in tree.children[0]]
            self.children += [[c + moved for c in below] for below in tree.children[1:]]
            self.radii += tree.radii[1:]
            centres.append(tree.centres[1:])
        self.centres = np.concatenate(centres)
        self._number()

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree, always to the closest centre."""
        out = np.empty(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, at = todo.pop()
            if self.leaf[node] >= 0:
                out[at] = self.leaf[node]
            elif len(at):
                near = _closest(vectors[at], self.centres[self.children[node]])
                todo += [(c, at[near == k]) for k, c in enumerate(self.children[node])]
        return out

    def walks(self, queries: np.ndarray, visits: int) -> Iterator[list[int]]:
        """For each query its first ``visits`` leaves, best branch first: by inner product with the centre, and half the node's reach."""
        children, leaf = self.children, self.leaf
        for at in range(0, len(queries), _BLOCK):
            some = queries[at:at + _BLOCK]
            reach = np.sqrt((some ** 2).sum(axis=1))[:, None] / 2
            for order in -(some @ self.centres.T) - reach * np.array(self.radii):
                cost = order.tolist()
                queue, found = [(0.0, 0)], []
                while queue and len(found) < visits:
                    node = heapq.heappop(queue)[1]
                    if leaf[node] >= 0:
                        found.append(leaf[node])
                    for c in children[node]:
                        heapq.heappush(queue, (cost[c], c))
                yield found


def _closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that take part, one per id: of the most common length, finite, without nulls, and not zero."""
    found = vectors.select(F.col("vec_id").cast("long"), "embedding")
    if found.schema["embedding"].dataType != ArrayType(FloatType()):
        found = found.withColumn("embedding", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = found.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sizes = found.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return found.where(F.size("embedding") == (sizes[0]["size"] if sizes else 0)).dropDuplicates(["vec_id"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(scores: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and exact scores of each query's ``k`` largest ``scores``, ties to the smaller id; a query never finds itself.

    Products of matrices round differently from place to place. All that may be among the best are therefore
    summed again, component by component, so equal vectors score the same everywhere.
    """
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    last = max(0, len(ids) - k)
    slack = 1e-12 * np.sqrt((queries ** 2).sum(axis=1) * (vectors ** 2).sum(axis=1).max())
    least = np.partition(scores, last, axis=1)[:, last] - np.nan_to_num(slack, posinf=0.0)
    row, col = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    exact = np.zeros(len(row))
    for a, b in zip(queries.T, vectors.T):
        exact += a[row] * b[col]
    order = np.lexsort((ids[col], -exact, row))
    row, col, exact = row[order], col[order], exact[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], col[first], exact[first]


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _filed(vectors: DataFrame, tree: Tree) -> DataFrame:
    """``vectors`` with the ``leaf`` of each."""
    held = vectors.sparkSession.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaf = pa.array(held.value.file(_matrix(batch.column("embedding"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaf], [*batch.schema.names, "leaf"])

    return vectors.mapInArrow(file, f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, leaf long")


def _fitted_tree(vectors: DataFrame, rows: int) -> Tree:
    """A tree whose leaves hold about ``LEAF_ROWS`` of all ``vectors``, or more where there would be over ``MAX_LEAVES``."""
    leaf_rows = max(LEAF_ROWS, rows // MAX_LEAVES)

    def subtree(sample: pa.Table) -> pa.Table:
        n = sample.column("n")[0].as_py()
        tree = Tree(_matrix(sample.column("embedding")), leaf_rows * len(sample) // n)
        return pa.table({"leaf": sample.column("leaf")[:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(FITTED_VECTORS).toArrow()
    tree = Tree(_matrix(sample.column("embedding")), max(LEAF_VECTORS, leaf_rows * len(sample) // rows))
    while rows > FITTED_VECTORS:
        filed = _filed(vectors, tree)
        full = filed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 4 * leaf_rows).toArrow()
        if not len(full):
            break
        drawn = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(1 << 30)) / (1 << 30) * F.col("n") < FITTED_VECTORS
        found = filed.join(F.broadcast(vectors.sparkSession.createDataFrame(full)), "leaf").where(drawn).groupBy("leaf").applyInArrow(subtree, "leaf long, tree binary")
        split = {r.leaf: t for r in found.toLocalIterator() if (t := pickle.loads(r.tree)).leaves > 1}
        if not split:
            break
        tree.graft(split)
    return tree


def _visits_needed(tree: Tree, filed: DataFrame, k: int) -> int:
    """Leaves to visit for ``RECALL`` of the true neighbours of some queries, found by comparing them with all vectors."""
    chosen = filed.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES).toArrow()
    ids, queries = chosen.column("vec_id").to_numpy(), _matrix(chosen.column("embedding"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors, vec_ids = _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
                row, col, score = _best(queries @ vectors.T, queries, ids, vectors, vec_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(vec_ids[col]), pa.array(score), batch.column("leaf").take(pa.array(col))],
                                                 ["query_id", "vec_id", "score", "leaf"])

    true = _top(filed.mapInArrow(compare, _FOUND + ", leaf long"), k).select("query_id", "leaf").toArrow()
    places = {i: {leaf: at for at, leaf in enumerate(walk)} for i, walk in zip(ids.tolist(), tree.walks(queries, tree.leaves))}
    ranks = sorted(places[q][leaf] for q, leaf in zip(*(c.to_pylist() for c in true.columns)))
    return ranks[max(0, int(np.ceil(RECALL * len(ranks))) - 1)] + 1 if ranks else 1


def _parts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each leaf its part, and how many parts it fills: neighbours share one while they fit, and a larger leaf has several."""
    first, blocks = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // PART_VECTORS))
    part, held = 0, 0
    for leaf, n in enumerate(sizes.tolist()):
        if held and held + n > PART_VECTORS:
            part, held = part + 1, 0
        first[leaf] = part
        part, held = (part + int(blocks[leaf]), 0) if blocks[leaf] > 1 else (part, held + n)
    return first, blocks


def _routed(queries: DataFrame, tree: Tree, visits: int, first: np.ndarray, blocks: np.ndarray) -> DataFrame:
    """Each query once per part it visits, with its ``leaves`` there."""
    held = queries.sparkSession.sparkContext.broadcast((tree, first, blocks))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, first, blocks = held.value
        for whole in batches:
            for batch in (whole.slice(at, _BLOCK) for at in range(0, len(whole), _BLOCK)):
                walks = [np.sort(w) for w in tree.walks(_matrix(batch.column("embedding")), visits)]
                leaves, query = np.concatenate(walks), np.repeat(np.arange(len(walks)), [len(w) for w in walks])
                part = first[leaves]
                begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (query[1:] != query[:-1])))
                lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(leaves)), pa.int32()), pa.array(leaves, pa.int64()))
                times = blocks[leaves[begins]]
                again = np.repeat(np.arange(len(begins)), times)
                block = np.arange(len(again)) - np.repeat(np.cumsum(times) - times, times)
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(query[begins][again])).columns, pa.array(part[begins][again] + block), lists.take(pa.array(again))],
                    ["vec_id", "embedding", "part", "leaves"])

    kind = queries.schema["embedding"].dataType.simpleString()
    return queries.mapInArrow(route, f"vec_id long, embedding {kind}, part long, leaves array<long>")


def nearest_neighbours(vectors: DataFrame, k: int = NEIGHBOURS, every: int = QUERY_EVERY) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``. Queries are the rows whose
    ``vec_id`` is divisible by ``every``; candidates are all rows but the
    query's own. Scores are inner products in double precision, and ties go to
    the smaller id. Vectors that are null or zero, or hold null or non-finite
    components, or differ in length from most, take no part. Repeated rows count
    once. An empty table gives no rows.
    """
    spark = vectors.sparkSession

    def search(queries: pa.Table, part: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(part):
            part = part.sort_by("leaf")
            here, ids, leaf = _matrix(part.column("embedding")), part.column("vec_id").to_numpy(), part.column("leaf").to_numpy()
            for at in range(0, len(queries), _BLOCK):
                some = queries.slice(at, _BLOCK)
                asked, asked_ids = _matrix(some.column("embedding")), some.column("vec_id").to_numpy()
                lists = some.column("leaves").combine_chunks()
                query, visited = np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
                scores = np.full((len(some), len(part)), -np.inf)
                for one in np.unique(leaf):
                    rows, columns = query[visited == one], slice(*np.searchsorted(leaf, [one, one + 1]))
                    scores[rows, columns] = asked[rows] @ here[columns].T
                row, col, score = _best(scores, asked, asked_ids, here, ids, k)
                found.append((asked_ids[row], ids[col], score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    with Scratch(spark) as scratch:
        usable = scratch.keep(_usable(vectors))
        equal = Window.partitionBy(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).orderBy("vec_id")
        # A query may itself be one of the k + 1.
        candidates = scratch.keep(usable.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy"))
        rows = candidates.count()
        if not rows:
            return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        tree = _fitted_tree(candidates, rows)
        filed = scratch.keep(_filed(candidates, tree))
        visits = _visits_needed(tree, filed, k)

        sizes = np.zeros(tree.leaves, np.int64)
        for r in filed.groupBy("leaf").count().toLocalIterator():
            sizes[r["leaf"]] = r["count"]
        first, blocks = _parts(sizes)
        places = spark.createDataFrame(list(zip(range(len(sizes)), first.tolist(), blocks.tolist())), "leaf long, first long, blocks long")
        routed = scratch.keep(_routed(usable.where(F.col("vec_id") % every == 0), tree, visits, first, blocks))
        # Parts that many queries visit are searched by several tasks.
        shares = routed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / PART_QUERIES).alias("shares"))
        asked = routed.join(shares, "part").withColumn("share", F.pmod(F.xxhash64("vec_id"), "shares")).drop("shares")
        searched = (filed.join(F.broadcast(places), "leaf").withColumn("part", F.col("first") + F.pmod(F.xxhash64("vec_id"), "blocks"))
                    .join(shares, "part").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
                    .select("part", "share", "vec_id", "embedding", "leaf"))
        found = asked.groupBy("part", "share").cogroup(searched.groupBy("part", "share")).applyInArrow(search, _FOUND)
        return stored(_top(found, k).select("query_id", "rank", "vec_id", "score"), "nearest_neighbours")
