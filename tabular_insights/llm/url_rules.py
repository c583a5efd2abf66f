"""Allow and block rules for URLs, applied by a sort-merge range join.

A host written backwards (``net.example.`` for example.net) is a prefix of all its
subdomains, so a rule covers an interval of the sorted hosts. Hosts and rules are sorted
and swept together; a stack holds the rules whose intervals are open, the innermost on top."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.sources.scratch import reliable_checkpoint

#: Rules that are applied in one pass; a longer list takes more passes.
PASS_RULES = 500_000
VERDICT_TYPE = "struct<rule: string, length: bigint, verdict: string>"


class Rule(NamedTuple):
    key: str
    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty for other texts and null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: str) -> str:
    """The host's labels from the last to the first, each with a dot: subdomains continue the key."""
    return "".join(label + "." for label in reversed(host.split("."))) if host else ""


def sweep(hosts: list[str], rules: list[Rule]) -> dict[str, list[Rule]]:
    """The rules open at each host, from one pass over both in the order of their keys."""
    covering, stack, at = {}, [], 0
    for key, host in sorted((host_key(h), h) for h in set(hosts) if h):
        while at < len(rules) and rules[at].key <= key:
            while stack and not rules[at].key.startswith(stack[-1].key):
                stack.pop()
            stack.append(rules[at])
            at += 1
        while stack and not key.startswith(stack[-1].key):
            stack.pop()
        covering[host] = stack.copy()
    return covering


def _judge_with(shared: Broadcast):
    def judge(hosts: pa.Array, paths: pa.Array, before: pa.Array) -> pa.Array:
        covering = sweep(pc.unique(hosts).to_pylist(), shared.value)
        found = []
        for host, path, old in zip(hosts.to_pylist(), paths.to_pylist(), before.to_pylist()):
            fits = [(len(r.host) + len(r.path), len(r.host), r.verdict == "block", r) for r in covering.get(host, ()) if path.startswith(r.path)]
            best = max(fits)[3] if fits else None
            if best and (not old or old["length"] < len(best.host) + len(best.path)):
                old = {"rule": best.host + best.path, "length": len(best.host) + len(best.path), "verdict": best.verdict}
            found.append(old)
        return pa.array(found, pa.struct([("rule", pa.string()), ("length", pa.int64()), ("verdict", pa.string())]))

    return F.arrow_udf(judge, VERDICT_TYPE)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow", pass_rules: int = PASS_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where the
    path starts with the rule's. The longest fitting rule wins (host and path together; then the longer host,
    then block before allow); without one, ``rule`` is null and the verdict ``default``. Null urls and
    those without ``://`` have an empty host, which no rule fits. Rules with a null part are left out.

    Each task sorts its own hosts, so a host of any weight costs no shuffle. Rules are
    counted first and applied in passes of about ``pass_rules``."""
    parts = ("host", "path", "verdict")
    rules = rules.select(*parts).dropna().where("host <> ''").distinct()
    passes = 1 + rules.count() // pass_rules
    judged = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), F.lit(None).cast(VERDICT_TYPE).alias("found"))
    for i in range(passes):
        share = [Rule(host_key(r.host), *r) for r in rules.where(F.pmod(F.xxhash64(*parts), F.lit(passes)) == i).toLocalIterator()]
        shared = pages.sparkSession.sparkContext.broadcast(sorted(share))
        judged = judged.withColumn("found", _judge_with(shared)("host", "path", "found"))
        if i + 1 < passes:
            judged = reliable_checkpoint(judged)
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
