"""Ranked lexical search with the roles turned round: documents stream past a small index of the searches.

The searched items' terms form an inverted index, which every task holds. A task reads its documents
batch by batch, counts the index's terms in each, and keeps the best documents of every item in a heap
of fixed size. The heaps of all tasks are merged in the end, so what is shuffled depends on the number of
tasks and items only, and no text leaves its task.

Items are indexed in blocks of ``BLOCK_TERMS`` terms, so that the index and the scores of a batch stay small
however many items there are; each block is one pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimspark.llm.word_hashes import TERM_BREAKS, word_hashes
from claimspark.settings import materialize

KEPT = 10
BLOCK_TERMS = 100_000
# Documents scored together: scores take this many times the items of a block.
DOCS_AT_ONCE = 256

HITS_SCHEMA = "item long, doc_id long, score long"


class ItemIndex(NamedTuple):
    """An inverted index of items: ``terms`` is sorted, and ``items[starts[t]:starts[t + 1]]`` hold term ``t``."""

    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    n_items: int


def index_items(texts: list[str | None]) -> ItemIndex:
    """The inverted index of ``texts``; an item holds each of its terms once."""
    held = [np.unique(words) for words in word_hashes(texts, TERM_BREAKS)]
    terms, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_inverse=True)
    order = np.argsort(at, kind="stable")
    owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
    return ItemIndex(terms, np.searchsorted(at[order], np.arange(len(terms) + 1)), owner[order], len(held))


def _item_blocks(items: DataFrame) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    """The items in blocks of bounded size: their numbers and texts."""
    numbers, texts, size = [], [], 0
    for row in items.select("item", "text").toLocalIterator():
        n = 1 + len(row.text or "") // 2
        if texts and size + n > BLOCK_TERMS:
            yield np.array(numbers), texts
            numbers, texts, size = [], [], 0
        numbers.append(row.item)
        texts.append(row.text)
        size += n
    if texts:
        yield np.array(numbers), texts


def _counted(index: ItemIndex, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms of the index a document holds, and how often."""
    if not len(index.terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    return np.unique(at[index.terms[at] == words], return_counts=True)


def _statistics(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents per term of the index."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        held, n_docs, n_terms = np.zeros(len(index.terms), np.int64), 0, 0
        for batch in batches:
            for words in word_hashes(batch["text"], TERM_BREAKS):
                n_docs += len(words) > 0
                n_terms += len(words)
                held[_counted(index, words)[0]] += 1
        found = np.flatnonzero(held)
        yield pd.DataFrame({"term": [-2, -1, *found], "n": [n_docs, n_terms, *held[found]]})

    sums = dict(docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).toPandas().itertuples(index=False))
    return int(sums.get(-2, 0)), int(sums.get(-1, 0)), np.array([sums.get(t, 0) for t in range(len(index.terms))], np.int64)


def term_weights(n_docs: int, held: np.ndarray) -> np.ndarray:
    """The weight of each term by the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


class Heaps:
    """The best ``KEPT`` documents of every item; of equal scores the lower ``doc_id`` is better."""

    def __init__(self, n_items: int) -> None:
        self.scores = np.zeros((n_items, KEPT), np.int64)
        self.ids = np.full((n_items, KEPT), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents with their ``scores``, one row per document and one column per item."""
        worst, worst_id = self.scores[:, -1], self.ids[:, -1]
        better = (scores > worst) | (scores == worst) & (scores > 0) & (ids[:, None] < worst_id)
        for item in np.flatnonzero(better.any(axis=0)):
            new = better[:, item]
            all_scores, all_ids = np.append(self.scores[item], scores[new, item]), np.append(self.ids[item], ids[new])
            best = np.lexsort((all_ids, -all_scores))[:KEPT]
            self.scores[item], self.ids[item] = all_scores[best], all_ids[best]


def _best_per_task(docs: DataFrame, index: ItemIndex, numbers: np.ndarray) -> DataFrame:
    """``item``, ``doc_id`` and ``score`` of the best documents that each task found for each item."""
    n_docs, n_terms, held = _statistics(docs, index)
    shared = docs.sparkSession.sparkContext.broadcast((index, term_weights(n_docs, held), numbers))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, weights, numbers = shared.value
        heaps = Heaps(index.n_items)
        for batch in batches:
            texts = word_hashes(batch["text"], TERM_BREAKS)
            for start in range(0, len(batch), DOCS_AT_ONCE):
                ids = batch["doc_id"].to_numpy()[start : start + DOCS_AT_ONCE]
                scores = np.zeros((len(ids), index.n_items), np.int64)
                for row, _ in enumerate(ids):
                    words = next(texts)
                    terms, n = _counted(index, words)
                    if not len(terms):
                        continue
                    length = 10 + 90 * len(words) * n_docs // n_terms
                    gains = weights[terms] * (1_000_000_000 * n // (1000 * n + 8 * length))
                    sizes = index.starts[terms + 1] - index.starts[terms]
                    # Places in the index of all items that hold one of the terms.
                    places = np.arange(sizes.sum()) + np.repeat(index.starts[terms] - np.cumsum(sizes) + sizes, sizes)
                    np.add.at(scores[row], index.items[places], np.repeat(gains, sizes))
                heaps.add(ids, scores)
        item, place = np.nonzero(heaps.scores)
        yield pd.DataFrame({"item": numbers[item], "doc_id": heaps.ids[item, place], "score": heaps.scores[item, place]})

    return docs.where("doc_id is not null").mapInPandas(search, HITS_SCHEMA)


def search_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``KEPT`` best documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. Rare
    terms, many occurrences and short documents score high. Only scores above 0 count; equal scores
    are ranked by ``doc_id``. Null and empty texts, of documents or items, have no terms and are in no
    result. Repeated items each get their result, repeated rows of documents each take a rank, and
    documents with a null ``doc_id`` count in the statistics but are not returned. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    numbered = materialize(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")))
    blocks = [_best_per_task(docs, index_items(texts), numbers) for numbers, texts in _item_blocks(numbered)]
    hits = reduce(DataFrame.union, blocks, spark.createDataFrame([], HITS_SCHEMA))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= KEPT)
    return ranked.join(numbered.drop("text"), "item").select("item_id", "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
