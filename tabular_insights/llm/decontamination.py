"""Finding benchmark passages in documents with Wu-Manber multi-pattern search over words.

The test strings are all windows of ten consecutive words of the benchmark's items. A cursor
looks at the block of words that would end a window. A shift table says how far the next
possible end is, so most positions are never looked at; where it says 0, the block's hash
selects the test strings ending in that block, and these are compared word by word."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.textbytes import ALNUM, lower_words, mix, slices
from tabular_insights.sources.scratch import reliable_checkpoint

WINDOW = 10
BLOCK = 3
#: Text of the benchmark that is searched for in one pass; a larger benchmark takes more passes.
PASS_BYTES = 32 << 20
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit", pa.binary()), ("items", pa.list_(pa.string()))])
FOUND_TYPE = "struct<n_words: bigint, n_hit: bigint, hit: binary, items: array<string>>"


class Searcher(NamedTuple):
    """Test strings of one length in words, sorted by the hash of their last block."""

    length: int
    block: int
    shift: np.ndarray
    suffix: np.ndarray
    words: np.ndarray  # strings x length
    first_item: np.ndarray  # where each string's items begin in ``items``
    items: np.ndarray


def _block_hash(code: np.ndarray, end: np.ndarray, block: int) -> np.ndarray:
    joined = code[end]
    for i in range(1, block):
        joined = mix(joined + code[end - i] * np.uint64(2 * i + 1))
    return joined


def build_searchers(texts: pa.Array, window: int = WINDOW) -> list[Searcher]:
    """One searcher per length of test string: ``window``, and less for shorter items."""
    words = lower_words(texts, ALNUM)
    sizes = np.bincount(words.text, minlength=len(texts))
    found = []
    for length in np.unique(np.minimum(sizes[sizes > 0], window)):
        of_size = sizes >= window if length == window else sizes == length
        starts = np.flatnonzero(of_size[words.text[: len(words.code) - length + 1]] & (words.text[: len(words.code) - length + 1] == words.text[length - 1 :]))
        strings, which = np.unique(words.code[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), words.text[starts]], axis=1), axis=0)
        block = min(BLOCK, int(length))
        flat = strings.ravel()
        ends = np.arange(len(strings))[:, None] * length + np.arange(block - 1, length)
        size = 1 << max(16, int(np.ceil(np.log2(ends.size * 16))))
        shift = np.full(size, length - block + 1, np.uint8)
        slots = (_block_hash(flat, ends, block) & np.uint64(size - 1)).astype(np.int64)
        np.minimum.at(shift, slots.ravel(), np.broadcast_to(np.arange(length - block, -1, -1, dtype=np.uint8), slots.shape).ravel())
        suffix = _block_hash(flat, ends[:, -1], block)
        order = np.argsort(suffix, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        pairs = pairs[np.argsort(rank[pairs[:, 0]], kind="stable")]
        first = np.searchsorted(rank[pairs[:, 0]], np.arange(len(order) + 1))
        found.append(Searcher(int(length), block, shift, suffix[order], strings[order], first, pairs[:, 1]))
    return found


def search(found: Searcher, code: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last word and test string of every occurrence within one text."""
    step = found.length - found.block + 1
    at = np.arange(found.length - 1, len(code), step)
    limit = np.minimum(at + step, len(code))  # each cursor answers for the ends before the next one's first
    mask = np.uint64(len(found.shift) - 1)
    ends, strings = [], []
    while len(at):
        block = _block_hash(code, at, found.block)
        shift = found.shift[(block & mask).astype(np.int64)]
        stop = np.flatnonzero((shift == 0) & (text[at] == text[at - found.length + 1]))
        candidate, low = at[stop], np.searchsorted(found.suffix, block[stop])
        while len(candidate):
            here = low < len(found.suffix)
            here[here] = found.suffix[low[here]] == _block_hash(code, candidate[here], found.block)
            candidate, low = candidate[here], low[here]
            same = np.ones(len(candidate), bool)
            for i in range(found.length):
                same[same] = code[candidate[same] - i] == found.words[low[same], found.length - 1 - i]
            ends.append(candidate[same])
            strings.append(low[same])
            low = low + 1
        at = at + np.maximum(shift, 1)
        on = at < limit
        at, limit = at[on], limit[on]
    return (np.concatenate(ends), np.concatenate(strings)) if ends else (np.zeros(0, np.int64),) * 2


def _scan(texts: pa.Array, before: pa.Array, searchers: list[Searcher], names: list[str]) -> pa.Array:
    """Adds to each text's earlier findings: word count, a bit per hit word, names of the items found."""
    words = lower_words(texts, ALNUM)
    change = np.zeros(len(words.code) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for searcher in searchers:
        ends, strings = search(searcher, words.code, words.text)
        np.add.at(change, ends - searcher.length + 1, 1)
        np.add.at(change, ends + 1, -1)
        n = searcher.first_item[strings + 1] - searcher.first_item[strings]
        at = np.repeat(searcher.first_item[strings] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs.append(np.stack([np.repeat(words.text[ends], n), searcher.items[at]], axis=1))
    hit = np.cumsum(change[:-1]) > 0
    items: dict[int, set] = {}
    for text, item in np.unique(np.concatenate(pairs), axis=0).tolist():
        items.setdefault(text, set()).add(names[item])
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
    any_hit = np.concatenate([[0], np.cumsum(hit)])
    rows = []
    for i, old in enumerate(before):
        bits = b""
        if any_hit[bounds[i + 1]] > any_hit[bounds[i]]:
            bits = np.packbits(hit[bounds[i] : bounds[i + 1]]).tobytes()
        known = items.get(i, set())
        if old.is_valid:
            old = old.as_py()
            bits = bytes(a | b for a, b in zip(bits, old["hit"])) if bits and old["hit"] else bits or old["hit"]
            known = known.union(old["items"])
        n_hit = int(np.unpackbits(np.frombuffer(bits, np.uint8)).sum()) if bits else 0
        rows.append({"n_words": int(bounds[i + 1] - bounds[i]), "n_hit": n_hit, "hit": bits, "items": sorted(known)})
    return pa.array(rows, FOUND)


def _scan_with(shared: Broadcast):
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        parts = [_scan(texts.slice(a, b - a), before.slice(a, b - a), *shared.value) for a, b in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], FOUND)

    return F.arrow_udf(scan, FOUND_TYPE)


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with a struct column ``passages``: ``n_words``, ``n_hit`` (words inside any
    occurrence), ``hit`` (a bit per word, empty if none) and ``items`` (sorted names of benchmark items with a window in the text).

    The benchmark's size is measured first, without repeated items. It is searched for in passes over shares of at
    most about ``pass_bytes`` each, so what a task holds doesn't grow with the benchmark. Null
    texts on either side have no words, and an item without an id is named by an empty string.
    ``docs`` keeps its rows and other columns and is not shuffled."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // pass_bytes
    found = docs.withColumn("passages", F.lit(None).cast(FOUND_TYPE))
    for i in range(passes):
        share = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == i).toArrow()
        names = share.column("name").to_pylist()
        searchers = build_searchers(share.column("text").combine_chunks(), window)
        shared = docs.sparkSession.sparkContext.broadcast((searchers, names))
        found = found.withColumn("passages", _scan_with(shared)(F.col(text_col), F.col("passages")))
        if i + 1 < passes:
            found = reliable_checkpoint(found)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """How much of each document is benchmark text: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence), ``n_items``, ``items_sha256`` (of the item names, comma-joined) and ``contaminated``."""
    found = find_passages(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), benchmark, window=window)
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"), (F.col("passages.n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns unchanged."""
    plain = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return find_passages(plain, benchmark, window=window).where(F.col("passages.n_hit") == 0).select("row.*")
