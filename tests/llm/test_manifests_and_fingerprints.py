"""Merkle manifests and SimHash groups against plain Python (all rows made up for the tests)."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tabular_insights.llm import merkle, simhash

ROW = "doc_id long, source string, text string, leaf string, path string, id long, key string, at int, size int"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def fold(nodes):
    """The top of ``nodes`` and each one's siblings on the way up."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in spans[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        nodes, spans = [sha(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in spans[i]] for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = []
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        tops.append(fold([leaf_of(r) for r in groups[name]]))
    root, above = fold([top for top, _ in tops])
    return sorted(
        (r[0] if r[0] is not None else -1, leaf_of(r), top, root, sha(*path, *up))
        for name, (top, paths), up in zip(names, tops, above) for r, path in zip(groups[name], paths)
    )


def digests(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y", 1, "z", 2, 3) for r in rows], ROW).withColumn("shown", F.lit("s"))
    found = merkle.manifest(docs, ["doc_id", "source", "text"], keep=["shown"])
    root = merkle.folded(F.col("leaf"), F.col("path"))
    found = found.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", merkle.proof_digest(F.col("path")), (root == F.col("root")).alias("same"), "shown").collect()
    assert all(r.same and r.shown == "s" for r in found)
    return sorted(tuple(r)[:5] for r in found)


@pytest.mark.parametrize("shape", ["dense", "far apart", "one group", "one row", "many groups"])
def test_manifest_matches_hashlib(spark, shape):
    draw = random.Random(shape)
    rows = {
        "dense": [(i, draw.choice([None, "", "-", "a", "é", "z", "\U0001f600"]), f"t{i}") for i in range(700)],
        "far apart": [(draw.randrange(-(1 << 63), 1 << 63), draw.choice("ab"), "é" * draw.randrange(3)) for _ in range(300)],
        "one group": [(i, "a", None) for i in range(257)],
        "one row": [(7, None, None)],
        "many groups": [(i, f"g{i}", "t") for i in range(40)],
    }[shape]
    draw.shuffle(rows)
    assert digests(spark, rows) == expected(rows)


def test_repeated_and_missing_ids_are_leaves_in_a_fixed_order(spark):
    rows = [(i % 60, "a", f"t{i % 90}") for i in range(300)] + [(None, "a", f"n{i % 7}") for i in range(40)] + [(None, None, None), (5, None, "x")]
    assert digests(spark, rows) == expected(rows)
    assert digests(spark, []) == []


def test_an_altered_row_gives_another_root(spark):
    docs = spark.createDataFrame([(i, "a", f"T{i}", *"xy", 1, "z", 2, 3) for i in range(50)], ROW)
    docs = docs.withColumn("shown", merkle.row_digest(F.col("doc_id"), F.when(F.col("doc_id") < 9, F.lower("text")).otherwise(F.col("text"))))
    found = merkle.manifest(docs, ["doc_id", "text"], keep=["shown"])
    assert found.where(merkle.folded(F.col("shown"), F.col("path")) == F.col("root")).count() == 41


def fingerprint(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint_groups_match_brute_force(make_docs):
    draw = random.Random(1)
    base = [f"w{draw.randrange(500)}" for _ in range(600)]
    rows = [(i, " ".join(f"W{draw.randrange(90)}É" for _ in range(draw.randrange(1, 30)))) for i in range(60)]
    for i in range(100, 260):  # near copies whose fingerprints lie around the threshold
        words = list(base)
        for _ in range(draw.randrange(12)):
            words[draw.randrange(600)] = f"edit{draw.randrange(40)}"
        rows.append((i, " \t".join(words)))
    rows += [(901, None), (902, ""), (903, " \n"), (904, "one"), (905, "ONE"), (906, "many words " * 50_000), (None, "one"), (None, "alone without an id")]
    codes = [(i, fingerprint(text)) for i, text in rows]
    group = components({c for _, c in codes}, lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for i, code in codes:
        if i is not None:
            least[group[code]] = min(i, least.get(group[code], i))
    got = simhash.similar_fingerprints(make_docs(rows)).collect()
    assert sorted(map(str, got)) == sorted(f"Row(doc_id={i}, fingerprint='{c:016x}', component_id={least.get(group[c])})" for i, c in codes)
    assert 1 < len({r.component_id for r in got if r.doc_id in range(100, 260)}) < 160  # the threshold is put to the test
    assert simhash.similar_fingerprints(make_docs([])).count() == 0


@pytest.mark.parametrize("homes", [5, 4096])
def test_links_connect_crowded_fingerprints_without_pairing_them(spark, homes):
    draw, codes = random.Random(2), set()
    for _ in range(400):  # a dense ball, and chains leading out of it
        code = 0x0123456789ABCDEF if draw.random() < 0.7 or not codes else draw.choice(sorted(codes))
        for _ in range(draw.randrange(4)):
            code ^= 1 << draw.randrange(64)
        codes.add(code)
    signed = lambda code: code - (1 << 64) if code >> 63 else code
    links = simhash.links(spark.createDataFrame([(signed(c),) for c in codes], "code long"), homes).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
    pairs = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    near = lambda a, b: (a ^ b).bit_count() <= 3
    assert components(codes, lambda a, b: (signed(a), signed(b)) in pairs) == components(codes, near)
    if homes == 4096:
        assert len(links) < sum(near(a, b) for a in codes for b in codes) / 4
