"""Nearest vectors by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is indexed in one of its leaves. A query
goes through the tree best bin first: a priority queue holds the branches seen so far by their
similarity, and the next leaf visited is always the most promising one. How many leaves a query
visits is widened until the true neighbours of some queries, found by brute force over all
vectors, are reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorkit.llm.shared import stored

SAMPLE_ROWS = 50_000  # vectors the tree is fitted on, about, if there are more; raise it with the size of the corpus
BRANCHES, LEAF_ROWS, TURNS = 12, 500, 8
CALIBRATION_QUERIES, RECALL = 200, 0.96
CHUNK_ROWS = 20_000  # vectors of one leaf, and queries for it, that are searched together


def rows_of(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = batch.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class MeansTree:
    """Nodes in one array; the children of a node stand together, and a leaf has none."""

    def __init__(self, sample: np.ndarray, seed: int = 5) -> None:
        self.random = np.random.default_rng(seed)
        self.centres, self.first, self.count = [np.zeros(sample.shape[1])], [0], [0]
        waiting = [(0, unit(sample))]
        while waiting:
            node, rows = waiting.pop()
            groups = self.split(rows) if len(rows) > LEAF_ROWS else []
            if len(groups) > 1:
                self.first[node], self.count[node] = len(self.centres), len(groups)
                for group in groups:
                    waiting.append((len(self.centres), group))
                    self.centres.append(group.mean(axis=0))
                    self.first.append(0)
                    self.count.append(0)
        self.centres, self.first, self.count = np.array(self.centres), np.array(self.first), np.array(self.count)

    def split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Groups of rows around means, by a few turns of k-means; no more groups than fill their leaves."""
        branches = min(BRANCHES, -(-len(rows) // LEAF_ROWS))
        centres = rows[self.random.choice(len(rows), branches, replace=False)]
        for _ in range(TURNS):
            nearest = (rows @ centres.T).argmax(axis=1)
            centres = unit(np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(branches)]) + 1e-12)
        nearest = (rows @ centres.T).argmax(axis=1)
        return [rows[nearest == k] for k in range(branches) if (nearest == k).any()]

    def children(self, node: int) -> slice:
        """Where the children of ``node`` stand."""
        return slice(self.first[node], self.first[node] + self.count[node])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the most similar child."""
        vectors, at = unit(vectors), np.zeros(len(vectors), np.int64)
        while (inner := self.count[at] > 0).any():
            for node in np.unique(at[inner]):
                own = np.flatnonzero(at == node)
                at[own] = self.first[node] + (vectors[own] @ self.centres[self.children(node)].T).argmax(axis=1)
        return at

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising on, each found through a queue of open branches."""
        query, queue = query / np.linalg.norm(query), [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.count[node]:
                yield node
                continue
            part = self.children(node)
            for likeness, child in zip((self.centres[part] @ query).tolist(), range(part.start, part.stop)):
                heapq.heappush(queue, (-likeness, child))

    def visited(self, query: np.ndarray, visits: int, held: dict[int, int], least: int) -> Iterator[int]:
        """The first ``visits`` leaves, and more until they hold ``least`` vectors; ``held`` says how many each holds."""
        seen = 0
        for n, leaf in enumerate(self.visits(query)):
            if n >= visits and seen >= least:
                return
            seen += held.get(leaf, 0)
            yield leaf


def best(queries: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the places of at least its ``k`` nearest vectors, ties included, and their cosines.

    Cosines are summed in the order of the components, so equal vectors always get equal values.
    """
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    scaled = vectors / lengths[:, None]
    for at in range(0, len(queries), 256):
        block = queries[at : at + 256]
        own = np.sqrt((block * block).sum(axis=1))
        near = (block / own[:, None]) @ scaled.T
        least = np.partition(near, -k, axis=1)[:, -k] if len(vectors) > k else np.full(len(block), -2.0)
        for query, length, row, edge in zip(block, own, near, least):
            found = np.flatnonzero(row >= edge - 1e-12)
            yield found, (vectors[found] * query).sum(axis=1) / (lengths[found] * length)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Distinct rows whose vector is finite, not zero and as long as most, as ``vec_id`` and ``vector``."""
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where("vec_id is not null and size(vector) > 0")
    size = rows.agg(F.mode(F.size("vector"))).first()[0] or 0
    finite = "forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    return rows.where(F.size("vector") == size).where(finite).distinct()


def smallest(rows: DataFrame, k: int, by: list[str], order: list[Column]) -> DataFrame:
    """The first ``k`` rows of each group; each task cuts its own rows first, so no group is gathered whole."""
    return rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("_rank") <= k).drop("_rank")


def drawn(groups: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` vectors with their hashes, or all if there are fewer; each row is judged by its own hash where it lies."""
    hashed = groups.select("vector", F.xxhash64("vector").alias("hash"))
    share = rows / max(1, groups.count())
    return hashed if share >= 1 else hashed.where(F.pmod("hash", F.lit(1 << 40)) < int(share * (1 << 40)))


def in_parts(routed: DataFrame, indexed: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors of each leaf in parts of about ``rows``; every part of one side meets every part of the other."""
    count = lambda side, name: side.groupBy("leaf").agg(F.ceil(F.count("*") / rows).alias(name))
    leaves = F.broadcast(count(indexed, "parts").join(count(routed, "query_parts"), "leaf"))  # a row for each leaf
    each = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    asking = routed.join(leaves, "leaf").select(*routed.columns, F.pmod(F.xxhash64("search"), "query_parts").alias("query_part"), each("parts").alias("part"))
    members = indexed.join(leaves, "leaf").select(*indexed.columns, F.pmod(F.xxhash64("vector"), "parts").alias("part"), each("query_parts").alias("query_part"))
    return asking, members


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest other vectors of each query: query_id, rank, vec_id, score.

    ``is_query`` selects queries by ``vec_id``. Nearest first, ties to the smaller id; score is the
    cosine. Rows without an id, and null, zero, unfinished or differently long vectors take no part.
    Repeated rows count once. Equal vectors are searched once, whatever their number.
    """
    rows = stored(usable(vectors, key, vector), "vectors")
    session = rows.sparkSession
    # Of equal vectors only the k + 1 smallest ids can be in a result.
    groups = smallest(rows, k + 1, ["vector"], [F.col("vec_id")]).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    groups = stored(groups, "vector-groups")
    sample = drawn(groups, sample_rows).toArrow().sort_by("hash")
    if not len(sample):
        return session.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = session.sparkContext.broadcast(MeansTree(rows_of(sample, "vector")))  # bounded by the sample

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column("leaf", pa.array(shared.value.leaves_of(rows_of(batch, "vector"))))

    indexed = stored(groups.mapInArrow(index, "vector array<double>, ids array<long>, leaf long"), "vector-index")
    asked = stored(rows.where(is_query).join(indexed, "vector").select(F.col("vec_id").alias("query_id"), F.col("ids")[0].alias("search"), "vector"), "vector-queries")
    searches = asked.select("search", "vector").distinct()
    visits = leaf_visits(searches, indexed, shared, k)
    held = {r["leaf"]: r["held"] for r in indexed.groupBy("leaf").agg(F.sum(F.size("ids")).alias("held")).collect()}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            leaves = [list(shared.value.visited(q, visits, held, k + 1)) for q in rows_of(batch, "vector")]
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = {"search": [], "vec_id": [], "score": []}
        if len(queries) and len(members):
            ids = members.column("ids").to_pylist()
            for query, (places, scores) in zip(queries.column("search").to_pylist(), best(rows_of(queries, "vector"), rows_of(members, "vector"), k + 1)):
                pairs = sorted((-s, i) for p, s in zip(places.tolist(), scores.tolist()) for i in ids[p])[: k + 1]
                found["search"] += [query] * len(pairs)
                found["vec_id"] += [i for _, i in pairs]
                found["score"] += [-s for s, _ in pairs]
        return pa.table(found, schema=pa.schema([("search", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    routed = stored(searches.mapInArrow(route, "search long, vector array<double>, leaves array<long>"), "vector-routes")
    asking, members = in_parts(routed.select("search", "vector", F.explode("leaves").alias("leaf")), indexed, CHUNK_ROWS)
    key = ["leaf", "part", "query_part"]
    hits = asking.groupBy(*key).cogroup(members.groupBy(*key)).applyInArrow(search, "search long, vec_id long, score double")
    order = [F.desc("score"), F.col("vec_id")]
    hits = smallest(hits, k + 1, ["search"], order)
    answers = asked.select("query_id", "search").join(hits, "search").where("query_id != vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def leaf_visits(searches: DataFrame, indexed: DataFrame, tree: object, k: int) -> int:
    """Leaves to visit so that ``RECALL`` of the true neighbours of some queries are reached.

    The neighbours of ``CALIBRATION_QUERIES`` queries are found by brute force over all vectors.
    """
    chosen = rows_of(searches.orderBy(F.xxhash64("search"), "search").limit(CALIBRATION_QUERIES).select("vector").toArrow(), "vector") if searches.head(1) else []
    if not len(chosen):
        return 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            leaves = batch.column("leaf").to_numpy()
            for query, (places, scores) in enumerate(best(chosen, rows_of(batch, "vector"), k + 1)):
                top = np.argsort(-scores, kind="stable")[: k + 1]
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(top), pa.int64()), pa.array(leaves[places[top]]), pa.array(scores[top])], names=["query", "leaf", "score"])

    true = smallest(indexed.select("vector", "leaf").mapInArrow(compare, "query long, leaf long, score double"), k + 1, ["query"], [F.desc("score"), F.col("leaf")]).collect()
    places = [{leaf: n for n, leaf in enumerate(tree.value.visits(q), 1)} for q in chosen]
    needed = np.sort([places[r["query"]][r["leaf"]] for r in true])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1])
