"""Toxicity by nearest labelled examples.

A text is a TF-IDF vector over all words of the labelled examples, in which words that go with toxic
examples weigh more. Its nearest examples by exact cosine vote, closer ones more. The cosines come from an
inverted index, whose commonest words are kept as a matrix, since nearly every example has them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.textbytes import ALNUM, lower_words, slices
from tabular_insights.sources.scratch import stored

#: Labelled texts that the words and examples are learned from, about, and what they may measure together;
#: chosen by a hash of the id. Together they bound the index, which each task holds once.
EXAMPLES, EXAMPLE_BYTES = 20_000, 100 << 20
#: A word's weight grows by itself with each such step of the log-likelihood ratio for toxicity.
EVIDENCE = 3.0
#: Words kept as a matrix, and texts compared with it at once.
COMMON, BATCH = 256, 64
NEAREST = 15
#: Examples this near to a text (1 - cosine) count as copies of it, which outvote its other neighbours.
SAME = 0.01
SLICE = 512 << 10
#: In how many portions the words of the examples reach the driver.
PORTIONS = 8
SCORE_TYPE = "struct<score: double, neighbours: array<struct<id: bigint, similarity: double>>>"


class ExampleIndex(NamedTuple):
    """Postings by word; those of the commonest words are rows of a matrix instead."""

    terms: np.ndarray  # sorted word codes
    worth: np.ndarray  # weight of each word
    ids: np.ndarray
    toxic: np.ndarray  # share of toxic labels among equal texts
    place: np.ndarray  # each word's row in ``common``, or -1
    common: np.ndarray  # common words x examples
    first: np.ndarray  # terms + 1: where the postings of a word begin
    example: np.ndarray
    weight: np.ndarray
    prior: float  # share of toxic examples
    silent: float  # score of texts that share no word with any example


def vectors(texts: pa.Array, terms: np.ndarray, worth: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's terms and their weights: (1 + ln count) times the word's worth, of length 1."""
    words = lower_words(texts, ALNUM)
    code = words.code.view(np.int64)
    at = np.searchsorted(terms, code)
    known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == code) if len(terms) else np.zeros(0, int)
    cell, count = np.unique(words.text[known] * len(terms) + at[known], return_counts=True)
    text, term = np.divmod(cell, max(1, len(terms)))
    weight = (1 + np.log(count)) * worth[term]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    return [(term[a:b], weight[a:b] / np.sqrt((weight[a:b] ** 2).sum()) if b > a else weight[a:b]) for a, b in zip(bounds, bounds[1:])]


def build_index(terms: np.ndarray, worth: np.ndarray, ids: np.ndarray, toxic: np.ndarray, n: np.ndarray, example: np.ndarray, weight: np.ndarray, prior: float, silent: float) -> ExampleIndex:
    """Index the examples by postings (the position of an example, its weight), ``n`` for each term in turn."""
    often = np.argsort(-n, kind="stable")[:COMMON]
    place = np.full(len(terms), -1, np.int16)
    place[often] = np.arange(len(often))
    common, rare, ends = np.zeros((len(often), len(ids)), np.float32), np.ones(len(example), bool), np.cumsum(n)
    for row, a, b in zip(common, (ends - n)[often], ends[often]):
        row[example[a:b]] = weight[a:b]
        rare[a:b] = False
    first = np.concatenate([[0], np.cumsum(np.where(place < 0, n, 0))])
    return ExampleIndex(terms, worth, ids, toxic, place, common, first, example[rare], weight[rare], prior, silent)


def nearest_of_each(index: ExampleIndex, found: list, k: int = NEAREST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector, positions and cosines of the ``k`` nearest examples, nearest first, among those that share a word."""
    for start in range(0, len(found), BATCH):
        part = found[start : start + BATCH]
        asked = np.zeros((len(part), len(index.common)), np.float32)
        for row, (term, weight) in zip(asked, part):
            dense = index.place[term] >= 0
            row[index.place[term[dense]]] = weight[dense]
        for cosine, (term, weight) in zip(asked @ index.common, part):
            a, n = index.first[term], index.first[term + 1] - index.first[term]
            at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
            cosine = cosine + np.bincount(index.example[at], np.repeat(weight, n) * index.weight[at], len(cosine))
            least = np.partition(cosine, -k)[-k] if len(cosine) > k else 0.0
            near = np.flatnonzero((cosine >= least) & (cosine > 0))
            near = near[np.lexsort((near, -cosine[near]))][:k]
            yield near, np.minimum(cosine[near], 1.0)


def nearest(index: ExampleIndex, term: np.ndarray, weight: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
    """:func:`nearest_of_each` for one vector."""
    return next(nearest_of_each(index, [(term, weight)], k))


def learn(ids: np.ndarray, toxic: np.ndarray, rows: np.ndarray, postings: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> ExampleIndex:
    """The index of examples (``rows`` labelled rows each) from portions of ``postings``: codes of words in order, the example's position and the count.

    All postings of a word lie in one portion; only weights and positions are kept of each."""
    prior = float(toxic.mean()) if len(toxic) else 0.0
    part = lambda seen, of, rate: seen * np.log(np.where(seen > 0, seen, 1) / of / max(rate, 1e-9))
    length = np.zeros(len(ids))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0, np.int64), np.zeros(0, np.min_scalar_type(len(ids))), np.zeros(0, np.float32))]
    for code, example, count in postings:
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[: len(code)])
        n = np.diff(first, append=len(code))
        bad = np.add.reduceat(toxic[example], first) if len(code) else np.zeros(0)
        evidence = np.where(bad > prior * n, 2 * (part(bad, n, prior) + part(n - bad, n, 1 - prior)), 0.0)
        worth = ((np.log((1 + len(ids)) / (1 + n)) + 1) * (1 + evidence / EVIDENCE)).astype(np.float32)
        weight = (1 + np.log(count, dtype=np.float32)) * np.repeat(worth, n)
        length += np.bincount(example, weight * weight, len(ids))
        found.append((code[first], worth, n, example.astype(found[0][3].dtype), weight))
    terms, worth, n, example, weight = map(np.concatenate, zip(*found))
    del found
    silent = length == 0
    weight *= (1 / np.sqrt(np.where(silent, 1, length))).astype(np.float32)[example]
    return build_index(terms, worth, ids, toxic, n, example, weight, prior, float((toxic * rows)[silent].sum() / (rows[silent].sum() + 1)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, id_col: str = "doc_id", text_col: str = "text", example_bytes: int = EXAMPLE_BYTES) -> ExampleIndex:
    """Learn from ``labels`` (the id column and ``toxic``, 0 or 1) and the texts of ``docs``.

    About ``examples`` labelled texts are read, or as many as have ``example_bytes`` together, chosen by a hash of the id;
    all of their words are indexed. Equal texts are one example, as toxic as the share of their labels that are.
    Null labels and labels without a document teach nothing."""
    labels = labels.where("toxic IS NOT NULL").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows, size = texts.select("id", F.octet_length("text").alias("size")).join(labels, "id").agg(F.count(F.lit(1)), F.sum("size")).first()
    share = min(1.0, examples / max(1, rows), example_bytes / max(1, size or 0))
    sample = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003.0 < share)
    labelled = texts.join(F.broadcast(sample), "id").groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.min("id").alias("id"), F.avg("toxic").alias("toxic"), F.count(F.lit(1)).alias("rows"), F.first("text").alias("text")
    )

    def cut(batches):
        for batch in batches:
            for a, b in slices(batch.column("text"), SLICE):
                part = batch.slice(a, b - a)
                words = lower_words(part.column("text"), ALNUM)
                order = np.lexsort((words.code, words.text))
                code, text = words.code[order], words.text[order]
                new = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (text[1:] != text[:-1])])[: len(code)])
                bounds = pa.array(np.searchsorted(text[new], np.arange(len(part) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (code[new].view(np.int64), np.diff(new, append=len(code)).astype(np.int32))]
                yield pa.record_batch([*(part.column(c) for c in ("id", "toxic", "rows")), *lists], ["id", "toxic", "rows", "code", "count"])

    words = stored(labelled.select("id", "toxic", "rows", "text").mapInArrow(cut, "id long, toxic double, rows long, code array<long>, count array<int>"), "example-words")
    known = words.select("id", "toxic", "rows").orderBy("id").toArrow()
    ids, toxic, rows = (known.column(c).to_numpy() for c in known.column_names)

    def postings() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Most of the index; Spark sorts it, and it comes in portions so that only what is kept of it adds up here."""
        each = words.select("id", F.inline(F.arrays_zip("code", "count")))
        for portion in range(-PORTIONS // 2, PORTIONS // 2):
            some = each.where(F.floor(F.col("code") / (2.0**64 / PORTIONS)) == portion).orderBy("code", "id").toArrow()
            yield some.column("code").to_numpy(), np.searchsorted(ids, some.column("id").to_numpy()), some.column("count").to_numpy()
            pa.default_memory_pool().release_unused()

    return learn(ids, toxic, rows, postings())


def judge(index: ExampleIndex, near: np.ndarray, cosine: np.ndarray) -> float:
    """The share of toxic votes, which fade with the square of the distance; the less alike the nearest example is, the more one further vote for harmless counts."""
    votes = ((1 + SAME - cosine[0]) / (1 + SAME - cosine)) ** 2
    return float(votes @ index.toxic[near] / (votes.sum() + 1 - cosine[0]))


def toxicity(text: Column, index: ExampleIndex) -> Column:
    """A struct of ``score`` (0 to 1) and ``neighbours``, the examples that decided it with their cosines.

    Texts that share no word with an example, among them empty and null ones, get the share of
    toxic labels among examples without words, counting one harmless one more."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(index)  # tasks read it once, not with the code

    def score(texts: pa.Array) -> pa.Array:
        index, found = shared.value, []
        for a, b in slices(texts, SLICE):
            for near, cosine in nearest_of_each(index, vectors(texts.slice(a, b - a), index.terms, index.worth)):
                neighbours = [{"id": i, "similarity": c} for i, c in zip(index.ids[near].tolist(), cosine.tolist())]
                found.append({"score": judge(index, near, cosine) if len(near) else index.silent, "neighbours": neighbours})
        return pa.array(found, pa.struct([("score", pa.float64()), ("neighbours", pa.list_(pa.struct([("id", pa.int64()), ("similarity", pa.float64())])))]))

    return F.arrow_udf(score, SCORE_TYPE)(text)


def drop_toxic(docs: DataFrame, index: ExampleIndex, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without texts that score ``threshold`` or more; columns unchanged."""
    return docs.where(toxicity(F.col(text_col), index)["score"] < threshold)
