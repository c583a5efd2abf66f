"""Near-duplicate detection with SimHash fingerprints and anchor points.

Fingerprints of 64 bits are linked if at most three bits differ, so in one of the two halves at most one does.
The anchors of a half are the words of a Hamming code on 31 of its bits: every fingerprint has exactly one of them
within the covering radius of one bit, its home, and visits all within that radius plus the one bit that may differ.
Whatever differs from a fingerprint by one bit there visits its home, so each anchor's fingerprints are compared
among themselves and no link is lost."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.components import connected
from tabular_insights.llm.textbytes import LOWER
from tabular_insights.sources.scratch import reliable_checkpoint, stored

SHINGLE = 3
SEED = 42
DIFFERING = 3
#: Hashes whose bits are counted at once.
CHUNK = 1 << 16
_LOWER = LOWER.tobytes()
#: Bits 1 to 31 by their number: mask k holds those whose number has bit k.
_PARITY = [np.uint64(sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)) for k in range(5)]


def fingerprint_of(text: str | None, length: int = SHINGLE) -> int:
    """The majority of each bit over the hashes of all ``length``-word shingles, repeats included.

    Fewer words are one shingle; without words it is 0."""
    words = (text or "").encode().translate(_LOWER).split()
    length = min(length, len(words)) or 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype(">u8"))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprint(text: Column, length: int = SHINGLE) -> Column:
    """:func:`fingerprint_of` for a column, as a signed long."""
    return F.arrow_udf(lambda texts: pa.array((fingerprint_of(t.as_py(), length) for t in texts), pa.uint64()).view(pa.int64()), "long")(text)


def anchors_of(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 31-bit numbers, the row and the anchor of every visit; the first visits, one per row, are the homes."""
    wrong = sum((np.bitwise_count(half & mask) & np.uint8(1)).astype(np.int64) << k for k, mask in enumerate(_PARITY))
    flip = lambda number: np.where(number > 0, np.uint64(1) << np.maximum(number - 1, 0).astype(np.uint64), np.uint64(0))
    rows, found = [np.arange(len(half))], [half ^ flip(wrong)]
    for i in range(1, 32):  # two bits whose numbers make up the wrong one lead to another anchor
        pair = np.flatnonzero((wrong > 0) & (i < i ^ wrong) & (i != wrong))
        rows.append(pair)
        found.append(half[pair] ^ flip(np.full(len(pair), i)) ^ flip(i ^ wrong[pair]))
    return np.concatenate(rows), np.concatenate(found)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        code = batch.column(0).to_numpy().view(np.uint64)
        for side in range(2):
            row, anchor = anchors_of((code >> np.uint64(32 * side)) & np.uint64(2**31 - 1))
            columns = [(anchor * np.uint64(2) + np.uint64(side)).view(np.int64), code[row].view(np.int64), np.arange(len(row)) < len(code)]
            yield pa.record_batch([pa.array(c) for c in columns], ["anchor", "code", "home"])


def forest(codes: np.ndarray, homes: int) -> Iterator[tuple[int, int]]:
    """Links from the first ``homes`` fingerprints to any of ``codes``, only as many as connect whatever is linked."""
    group = np.arange(len(codes))
    for i in range(homes):
        near = np.flatnonzero(np.bitwise_count(codes[i] ^ codes) <= DIFFERING)
        groups, first = np.unique(group[near], return_index=True)
        if len(groups) > 1:
            yield from ((int(codes[i]), int(codes[j])) for j in near[first] if group[j] != group[i])
            group[np.isin(group, groups)] = group[i]


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each anchor and part; rows arrive sorted by them, those at home first."""

    def links_of(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
        anchor, part, code, home = (np.concatenate([p.column(i).to_numpy(zero_copy_only=False) for p in pieces]) for i in range(4))
        starts = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])]))
        ends = np.append(starts[1:], len(anchor))
        homes = np.add.reduceat(home.astype(np.int64), starts)
        found = []
        for i in np.flatnonzero((homes > 0) & (ends - starts > 1)):
            found += forest(code[starts[i] : ends[i]].view(np.uint64), int(homes[i]))
        a, b = np.array(found, np.uint64).reshape(-1, 2).view(np.int64).T
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    held: list[pa.RecordBatch] = []  # the anchor that may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        last = int(np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))[-1]) + 1 if (anchor[0], part[0]) != (anchor[-1], part[-1]) else 0
        if held and (last or (held[-1].column(0)[-1].as_py(), held[-1].column(1)[-1].as_py()) != (anchor[0], part[0])):
            yield links_of([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield links_of([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield links_of(held)


#: Fingerprints at home in one anchor that a task compares with the anchor's visitors; a fuller anchor is split into parts.
HOMES = 4096


def links(codes: DataFrame, homes: int = HOMES) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``code``) which differ in at most three bits."""
    placed = codes.select("code").mapInArrow(_place, "anchor long, code long, home boolean")
    crowded = placed.where("home").groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / homes).cast("int").alias("parts")).where("parts > 1")
    dealt = placed.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    at_home = F.col("home") & (F.pmod(F.xxhash64("code"), F.col("parts")) == F.col("part"))
    dealt = dealt.select("anchor", "part", "code", at_home.alias("home"))
    return dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part", F.desc("home")).mapInArrow(_link, "a long, b long")


def similar_fingerprints(docs: DataFrame, length: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints that differ in at most three bits are linked; a component is what links connect, named by
    its smallest id. Null and empty texts have fingerprint 0 and are linked like others. Rows with a null id are
    linked too, but name a component never: one that has no other rows has a null ``component_id``. Rows repeated
    with one id each come back. Rows of one fingerprint enter the search as one."""
    marked = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), length).alias("code")), "fingerprints")
    classes = reliable_checkpoint(marked.groupBy("code").agg(F.min("doc_id").alias("first")))
    groups = connected(links(classes))
    named = classes.join(groups, classes.code == groups.node, "left").select("code", "first", F.coalesce("component", "code").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = marked.join(named.join(least, "component").select("code", "component_id"), "code")
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
