"""The best matching documents of each query text, by branch and bound over a document FP-tree.

Documents are cut down to the terms that occur in some query, rarest first, and
sorted.  Documents that start with the same terms then share a path of a tree,
as frequent item sets do in an FP-tree (Han, Pei and Yin, SIGMOD 2000).  Each
stretch of a path knows the most occurrences of its terms and the least length
measure of the documents below it, so it bounds their scores from above.

A query walks the tree depth first, a group of siblings at a time and the most
promising first.  It leaves out each subtree whose bound is below the worst of
the best documents found so far, and scores the documents at the ends exactly.
Every task searches its share of the documents; the few best of each task are
then ranked together.  Scores are whole numbers, so ties are real ties.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.llm.common import read_documents, saved
from lograft.session import ship_package
from lograft.sources.tables import table_path

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_CLEAN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Queries of one search; more are searched for in several turns.
QUERY_BYTES = 8 << 20
TREE_DOCS = 8_192
# Siblings that a walk looks into before the others.
FIRST_LOOK = 256


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_CLEAN).split()


def gain(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Score of a term per unit of its weight; grows with ``count`` and falls with ``length``."""
    return 1_000_000_000 * count // (1_000 * count + 8 * length)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + size), one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``sizes`` values."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class DocumentTree:
    """Documents as paths of ascending term numbers, with equal beginnings shared.

    Node n stands for the terms ``terms[at[n]:at[n] + size[n]]`` below its
    parent; ``best`` holds a bound of ``gain`` for each.  The children of n are
    ``child[n]:child[n] + children[n]`` and the documents that end there
    ``doc[n]:doc[n] + docs[n]``, as numbers into ``ids``.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, vectors: list[np.ndarray], counts: list[np.ndarray]):
        order = sorted(range(len(ids)), key=[v.astype(">u4").tobytes() for v in vectors].__getitem__)
        self.ids, self.lengths = ids[order], lengths[order]
        vectors, counts = [vectors[i] for i in order], [counts[i] for i in order]
        self.doc_size = np.fromiter(map(len, vectors), np.int64, len(vectors))
        self.doc_at = np.cumsum(self.doc_size) - self.doc_size
        self.doc_terms, self.doc_counts = np.concatenate(vectors), np.concatenate(counts)
        shared = np.zeros(len(ids) + 1, np.int64)  # terms in common with the document before
        for i in range(1, len(ids)):
            a, b = vectors[i - 1], vectors[i]
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            shared[i] = differ[0] if len(differ) else n
        self._grow(vectors, counts, shared)

    def _grow(self, vectors: list[np.ndarray], counts: list[np.ndarray], shared: np.ndarray) -> None:
        terms, best, size, children, docs = [], [], [], [], []
        # A level is a list of document ranges [first, last) that share their terms up to a depth.
        level = [(0, len(vectors), 0)]
        while level:
            below = []
            for first, last, depth in level:
                # The documents stay together up to the least overlap between neighbours.
                until = int(shared[first + 1:last].min()) if last - first > 1 else len(vectors[first])
                most = np.stack([counts[i][depth:until] for i in range(first, last)]).max(0) if until > depth else counts[first][:0]
                terms.append(vectors[first][depth:until])
                best.append(gain(most, self.lengths[first:last].min()))
                size.append(until - depth)
                ended = int(np.searchsorted(self.doc_size[first:last] > until, True))  # shorter ones are sorted first
                docs.append((first, ended))
                starts = first + ended
                cuts = starts + np.flatnonzero(shared[starts + 1:last] <= until) + 1
                parts = [starts, *cuts.tolist(), last] if starts < last else []
                below.extend((a, b, until) for a, b in zip(parts, parts[1:]))
                children.append(max(0, len(parts) - 1))
            level = below
        self.terms, self.best = np.concatenate(terms), np.concatenate(best)
        self.size, self.children = np.array(size), np.array(children)
        self.at = np.cumsum(self.size) - self.size
        self.child = 1 + np.cumsum(self.children) - self.children  # nodes are numbered level by level
        self.doc, self.docs = np.array(docs).T

    def search(self, query: np.ndarray, weights: np.ndarray, rest: np.ndarray, worst: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(documents, scores) of all that may reach ``worst``; send a higher limit back to narrow the walk.

        ``query`` holds its terms in ascending order, ``rest[i]`` the most that
        those from the i-th on can add, and ``weights`` the weight of every
        term, 0 if the query lacks it.
        """
        stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            nodes, above = stack.pop()
            keep = above + rest[np.searchsorted(query, self.terms[self.at[nodes]])] >= worst
            nodes, above = nodes[keep], above[keep]
            size = self.size[nodes]
            at = _ranges(self.at[nodes], size)
            reached = above + _sums(weights[self.terms[at]] * self.best[at], size)
            ending = nodes[(self.docs[nodes] > 0) & (reached >= worst)]
            if len(ending):
                docs = _ranges(self.doc[ending], self.docs[ending])
                at = _ranges(self.doc_at[docs], self.doc_size[docs])
                exact = weights[self.doc_terms[at]] * gain(self.doc_counts[at], np.repeat(self.lengths[docs], self.doc_size[docs]))
                worst = max(worst, (yield docs, _sums(exact, self.doc_size[docs])))
            after = np.where(size > 0, self.terms[self.at[nodes] + np.maximum(size, 1) - 1] + 1, 0)
            open_ = (self.children[nodes] > 0) & (reached + rest[np.searchsorted(query, after)] >= worst)
            nodes, reached = nodes[open_], reached[open_]
            below, reached = _ranges(self.child[nodes], self.children[nodes]), np.repeat(reached, self.children[nodes])
            if len(below) > FIRST_LOOK:
                # Siblings that begin with a heavy term of the query come first.
                order = np.argsort(-reached - weights[self.terms[self.at[below]]] * self.best[self.at[below]], kind="stable")
                stack.append((below[order[FIRST_LOOK:]], reached[order[FIRST_LOOK:]]))
                below, reached = below[order[:FIRST_LOOK]], reached[order[:FIRST_LOOK]]
            if len(below):
                stack.append((below, reached))


class Best:
    """The ``k`` best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def worst(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> int:
        good = scores >= self.worst
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]
        return self.worst


def _restricted(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document doc_id, n_terms (all of them), and the numbers and counts of those in ``terms``."""
    numbers = docs.sparkSession.sparkContext.broadcast(pickle.dumps({t: i for i, t in enumerate(terms)}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pickle.loads(numbers.value)
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                own = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                number, times = np.unique(own[own >= 0], return_counts=True)
                sizes.append(len(words)), found.append(number), counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, queries: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    """The ``k`` best documents of every task for each of ``queries``, by their number."""
    spark = docs.sparkSession
    asked = [sorted(set(terms_of(text))) for _, text in queries]
    terms = sorted({t for own in asked for t in own})
    vectors = saved(_restricted(docs, terms), "query-terms")
    n_docs, n_terms = vectors.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found_in = np.zeros(len(terms), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found_in[term] = n  # one row per query term at most
    order = np.argsort(found_in, kind="stable")  # rarest first
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in found_in[order]], np.int64)
    number = {t: int(place[i]) for i, t in enumerate(terms)}
    shared = spark.sparkContext.broadcast((place, weights, [np.array(sorted(number[t] for t in own), np.int64) for own in asked]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, weights, asked = shared.value
        best = [Best(k) for _ in asked]
        held: list[pa.RecordBatch] = []

        def look() -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            vectors, counts = [], []
            for own, times in zip(rows.column("terms"), rows.column("counts")):
                own, times = place[own.values.to_numpy()], times.values.to_numpy().astype(np.int64)
                by_place = np.argsort(own)
                vectors.append(own[by_place]), counts.append(times[by_place])
            sizes = rows.column("n_terms").to_numpy()
            # A document without id is ranked after all others.
            ids = rows.column("doc_id").fill_null(2**63 - 1).to_numpy()
            tree = DocumentTree(ids, 10 + 90 * sizes * n_docs // n_terms, vectors, counts)
            top = np.zeros(len(weights), np.int64)
            np.maximum.at(top, tree.terms, tree.best)
            own_weights = np.zeros(len(weights), np.int64)
            for query, top_docs in zip(asked, best):
                own_weights[query] = weights[query]
                rest = np.concatenate([np.cumsum((weights[query] * top[query])[::-1])[::-1], [0]])
                walk, limit = tree.search(query, own_weights, rest, top_docs.worst), None
                while True:
                    try:
                        docs, scores = walk.send(limit)
                    except StopIteration:
                        break
                    limit = top_docs.add(tree.ids[docs], scores)
                own_weights[query] = 0

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= TREE_DOCS:
                look()
                held = []
        if held:
            look()
        found = [(q, i, s) for q, b in enumerate(best) for i, s in zip(b.ids.tolist(), b.scores.tolist())]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return vectors.where("size(terms) > 0").select("doc_id", "n_terms", "terms", "counts").mapInArrow(
        search, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each query.

    ``docs`` needs doc_id (long) and text, ``queries`` item_id (long) and text.
    Returns item_id, rank (from 1), doc_id and score, for scores above 0; equal
    scores are ranked by ascending doc_id, a NULL id last.  A query term counts
    once; a rare one weighs more, and it counts more the more often it occurs in
    a document and the shorter that is.  NULL and empty texts match nothing.
    Rows that repeat a document or a query are ranked separately.
    """
    spark = docs.sparkSession
    ship_package(spark)
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = total // QUERY_BYTES + 1
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for turn in range(turns):
        block = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).select("item_id", "text").collect()
        if not block:
            continue
        by_rank = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], "own long, item_id long")
        ranked = (_search_block(docs, [(r.item_id, r.text) for r in block], k)
                  .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
                  .join(F.broadcast(ids), F.col("query") == F.col("own"))
                  .select("item_id", "rank", F.expr("nullif(doc_id, 9223372036854775807)").alias("doc_id"), "score"))
        found = found.union(ranked)
    return found


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best ``documents`` for each text of ``benchmark``."""
    return best_documents(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")), k=10)
