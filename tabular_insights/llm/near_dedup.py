"""Near-duplicate detection with circulant MinHash.

A text is the set of its word shingles. One permutation scatters the shingles over a ring of
32-bit numbers; a second one, shifted around the ring once per coordinate, ranks them, and
its least rank is that coordinate of the signature. Texts that agree in a band of coordinates
become candidates, and every link is confirmed on the full sets."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.llm.components import connected
from tabular_insights.llm.textbytes import LOWER, SPACED, cut_words, distinct, mix, runs, slices, utf8
from tabular_insights.sources.scratch import reliable_checkpoint

SHINGLE = 5
PERCENT = 80
#: 24 bands of 5 coordinates: two texts of similarity 0.8 become candidates with probability 0.9999.
BANDS, ROWS = 24, 5
SKETCH_TYPE = "struct<n: bigint, digest: binary, bands: array<bigint>>"


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles as hashes, sorted within each text, and the n + 1 bounds of the texts.

    A text of fewer words than a shingle, but not none, is one shingle."""
    data, offsets = utf8(texts)
    words = cut_words(LOWER[data], offsets, SPACED)
    code, first = runs(words.code, words.text, length)
    text, sizes = words.text[first], np.bincount(words.text, minlength=len(texts))
    for size in range(1, length):
        short, at = runs(words.code, words.text, size)
        alone = sizes[words.text[at]] == size
        code, text = np.concatenate([code, short[alone]]), np.concatenate([text, words.text[at][alone]])
    return distinct(code, text, len(texts))


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, starts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash signatures (coordinates x sets) of sets that begin at ``starts`` and are not empty."""
    ring = (mix(shingles) >> np.uint64(32)).astype(np.uint32)  # the first permutation scatters the sets
    least = np.empty((size, len(starts)), np.uint32)
    for k in range(size):  # the second one ranks them, turned by one more step for each coordinate
        least[k] = np.minimum.reduceat(_permute(ring), starts)
        ring += np.uint32(0x9E3779B1)
    return least


def _sketch_with(length: int):
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, bands = [], [], []
        for a, b in slices(texts):
            shingles, bounds = shingle_sets(texts.slice(a, b - a), length)
            full = np.flatnonzero(np.diff(bounds))
            joined = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * np.ones(len(full), np.uint64)
            if len(full):
                for rows in signatures(shingles, bounds[full]).reshape(ROWS, BANDS, len(full)):
                    joined = mix(joined * np.uint64(31) + rows)
            found: list = [None] * (b - a)
            for i, row in zip(full.tolist(), joined.T.view(np.int64) if len(full) else []):
                found[i] = row
            sizes += np.diff(bounds).tolist()
            digests += [hashlib.blake2b(shingles[i:j].tobytes(), digest_size=16).digest() for i, j in zip(bounds, bounds[1:])]
            bands += found
        arrays = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(arrays, ["n", "digest", "bands"])

    return F.arrow_udf(sketch, SKETCH_TYPE)


def _pack_with(length: int):
    def pack(texts: pa.Array) -> pa.Array:
        packed = []
        for a, b in slices(texts):
            shingles, bounds = shingle_sets(texts.slice(a, b - a), length)
            packed += [shingles[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]
        return pa.array(packed, pa.binary())

    return F.arrow_udf(pack, "binary")


def _unpack(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(p.as_buffer(), np.uint64) for p in packed]


def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Size of the intersection of two packed sets."""
    return pa.array([len(a) + len(b) - len(np.union1d(a, b)) for a, b in zip(_unpack(left), _unpack(right))], pa.int64())


def _apart_with(percent: int):
    def apart(members: pa.Array, centres: pa.Array) -> pa.Array:
        """How each packed set differs from its centre: what both have (a count), what it adds, and what it lacks.

        What it lacks is left out for sets with too much outside their centre to match another one inside it."""
        common, added, lacking = [], [], []
        for own, centre in zip(_unpack(members), _unpack(centres)):
            more = np.setdiff1d(own, centre, assume_unique=True)
            common.append(len(own) - len(more))
            added.append(more.view(np.int64))
            inside = 100 * common[-1] >= percent * len(own)
            lacking.append(np.setdiff1d(centre, own, assume_unique=True).view(np.int64) if inside else [])
        arrays = [pa.array(common, pa.int64()), pa.array(added, pa.list_(pa.int64())), pa.array(lacking, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(arrays, ["common", "added", "lacking"])

    return F.arrow_udf(apart, "struct<common: bigint, added: array<bigint>, lacking: array<bigint>>")


def _with_sets(pairs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``pairs`` of ids ``a``, ``b`` with the packed sets ``left`` and ``right``. Only texts named in a pair are cut into shingles."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = reliable_checkpoint(texts.join(named, "id").select("id", _pack_with(length)("text").alias("set")))
    return pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")


def _reaches(percent: int, common: str, sizes: str) -> Column:
    """Whether two sets with ``common`` shared members and that sum of sizes are similar enough."""
    return F.expr(f"{100 + percent} * ({common}) >= {percent} * ({sizes})")


def _rarest(members: DataFrame) -> DataFrame:
    """The differences from the centre of which every partner must share one.

    If two texts share at least ``needed`` additions (or gaps), then also one that isn't among the ``needed`` - 1
    commonest of either. So the commonest ones, which many texts have, are left out, and with them all that only one component has."""
    kept = ["centre", "id", "component", "n", "common"]
    kinds = members.select(*kept, F.expr("stack(2, false, added, needed_added, true, lacking, needed_lacking) AS (gap, shingles, needed)"))
    single = kinds.withColumn("shingle", F.explode("shingles")).drop("shingles")
    counts = single.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("texts"), (F.min("component") < F.max("component")).alias("mixed")).where("mixed")
    place = F.row_number().over(Window.partitionBy("centre", "id", "gap").orderBy(F.desc("texts"), "shingle"))
    ranked = single.join(counts, ["centre", "shingle"]).withColumn("place", place)
    return ranked.where("place >= needed").select("centre", "shingle", "gap", "id", "component", "n", "common")


def linked_components(sketches: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of every sketch: what the links between similar candidates connect, found without comparing all pairs.

    In each bucket only the centre (the text with the fullest buckets) is compared with every
    other text. That leaves similar texts of which one isn't similar to the centre. Being closer to each other than
    to the centre, they either share shingles that it lacks, or lack some together that it has. A join on the rarest
    of these differences finds the pairs that can still reach the threshold, and they are compared too. So no link is
    lost. Texts that differ from the centre in one way, such as shortened copies, meet in buckets of their own; they
    are one component by then and not joined with each other."""
    placed = sketches.select("id", "n", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = reliable_checkpoint(placed.join(sizes, "bucket"))
    weight = crowded.groupBy("id").agg(F.sum("size").alias("weight"))
    centre = crowded.join(weight, "id").groupBy("bucket").agg(F.max(F.struct("weight", -F.col("id"), "id", "n")).alias("centre"))
    stars = crowded.join(centre, "bucket").where("id <> centre.id").select(F.col("id").alias("a"), F.col("centre.id").alias("b"), F.col("n").alias("n_a"), F.col("centre.n").alias("n_b")).distinct()
    compared = _with_sets(stars, texts, length).select("a", "b", "n_a", "n_b", _apart_with(percent)("left", "right").alias("apart"))
    compared = reliable_checkpoint(compared.select("a", "b", "n_a", "n_b", "apart.*", _reaches(percent, "apart.common", "n_a + n_b").alias("linked")))

    groups = connected(compared.where("linked").select("a", "b"))
    # a centre whose texts are all linked to it has nothing left to find
    open_centres = compared.groupBy("b").agg(F.min("n_a").alias("n_least"), F.every("linked").alias("closed")).where("NOT closed")
    share = f"{percent} / {100 + percent}"
    members = compared.join(open_centres, "b").join(groups, F.col("a") == F.col("node"), "left").select(
        F.col("b").alias("centre"), F.col("a").alias("id"), F.coalesce("component", "a").alias("component"), F.col("n_a").alias("n"), "common", "added", "lacking",
        # additions that a partner must share at least, given how small it can be
        F.expr(f"greatest(1, ceil({percent} * (n_a + greatest(n_least, n_a * {percent} / 100)) / {100 + percent}) - common)").alias("needed_added"),
        # gaps that it must share if it shares no addition; the partner of a text that is linked to the centre is not
        F.expr(f"greatest(1, ceil(if(linked, n_b - common - {share} * (n_b - n_a), {share} * (n_a + n_b) - common) - 0.001))").alias("needed_lacking"),
    )
    rare = _rarest(members)
    x, y = (rare.toDF(*(f"{c}_{s}" if c not in ("centre", "shingle", "gap") else c for c in rare.columns)) for s in "xy")
    reach = _reaches(percent, "least(common_x, common_y) + if(gap, 0, least(n_x - common_x, n_y - common_y))", "n_x + n_y")
    pairs = x.join(y, ["centre", "shingle", "gap"]).where("id_x < id_y AND component_x <> component_y").where(reach)
    ends = pairs.select(F.col("id_x").alias("a"), F.col("id_y").alias("b"), (F.col("n_x") + F.col("n_y")).alias("sizes"), F.col("component_x").alias("from"), F.col("component_y").alias("to"))
    more = _with_sets(reliable_checkpoint(ends.distinct()), texts, length).withColumn("common", F.arrow_udf(_common, "long")("left", "right"))
    joined = connected(more.where(_reaches(percent, "common", "sizes")).select(F.col("from").alias("a"), F.col("to").alias("b")))
    named = sketches.join(groups, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("first"))
    return named.join(joined, F.col("first") == F.col("node"), "left").select("id", F.coalesce("component", "first").alias("component"))


def _key(id_col: str, text_col: str) -> Column:
    """The id, or for rows without one a number from the text, beyond usual ids so that these name components first."""
    return F.coalesce(F.col(id_col), F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text_col), 2))


def _components(docs: DataFrame, length: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, its key ``id``, ``n`` and ``component_id`` of every row."""
    texts = docs.select(F.col(id_col).alias("doc_id"), _key(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    sketches = reliable_checkpoint(texts.select("doc_id", "id", _sketch_with(length)("text").alias("sketch")).select("doc_id", "id", "sketch.*"))
    classes = reliable_checkpoint(sketches.where("n > 0").groupBy("digest").agg(F.min(F.struct("id", "n", "bands")).alias("first")).select("digest", "first.*"))
    # rows without an id that have one text have one key, and one of them is enough to compare
    unnamed = texts.where("doc_id IS NULL").select("id", "text").dropDuplicates(["id"])
    groups = linked_components(classes, texts.where("doc_id IS NOT NULL").select("id", "text").unionByName(unnamed), length, percent)
    named = classes.select("digest", "id").join(groups, "id").select("digest", "component")
    return sketches.join(named, "digest", "left").select("doc_id", "id", "n", F.coalesce("component", "id").alias("component_id"))


def near_duplicates(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Two texts are linked if their sets of ``length``-word shingles have ``percent`` % of their union in common;
    a component is what links connect, named by its smallest id, and that row is kept. Texts without
    words, null ones among them, have no shingles, are linked with nothing and kept. Rows with equal sets,
    such as copies, enter the search as one. Rows repeated with one id share its fate. Rows with a null id are
    compared like others; one is kept only if its component has no id at all, which a number from its text
    then names, and null ids with the same text share its fate."""
    found = _components(docs, length, percent, id_col, text_col)
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component; columns unchanged.

    An id that different texts share says nothing about a row, so such rows are treated like ones with a null id: of those
    with the same text, one is left at most, and none if a row with an id of its own is in their component."""
    content = F.xxhash64(text_col)
    shared = docs.groupBy(F.col(id_col).alias("id")).agg((F.min(content) < F.max(content)).alias("shared")).where("shared AND id IS NOT NULL")
    named = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not shared.isEmpty():
        named = named.join(shared, "id", "left").select("row", F.when(F.col("shared").isNull(), F.col("id")).alias("id"), "text")
    dropped = _components(named, length, percent, "id", "text").where("id <> component_id").select("id")
    rows = named.where("id IS NOT NULL").unionByName(named.where("id IS NULL").dropDuplicates(["text"]))
    return rows.select("row", _key("id", "text").alias("id")).join(dropped, "id", "left_anti").select("row.*")
