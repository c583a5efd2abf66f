"""Manifest parsing, validation and loading against a plain-Python statement of the rules."""

import os

import pyarrow.parquet as pq
import pytest

import manifest_oracle as ref
from tabular_insights.plans import manifests
from tabular_insights.plans.passengers import PASSENGER_COLUMNS


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, ref.load(folder)


def test_parse_strings(spark, case):
    folder, lines = case
    expected = []
    for r, header, fields, reason in ref.classify(lines):
        if reason in ("blank", "field_count"):
            continue
        named = dict(zip(header, fields))
        expected.append((r["file_name"], r["line_no"], *[named.get(c) for c in PASSENGER_COLUMNS]))
    got = [tuple(r) for r in manifests.manifest_parse_strings(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_parse_typed(spark, case):
    folder, lines = case
    expected = []
    for r, header, fields, reason in ref.classify(lines):
        if reason in ("blank", "field_count"):
            continue
        rec, bad = ref.typed_record(header, fields)
        expected.append((r["file_name"], r["line_no"], bad, *[_norm(rec[c]) for c in PASSENGER_COLUMNS]))
    got = [tuple(_norm(v) for v in r) for r in manifests.manifest_parse_typed(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_quarantine(spark, case):
    folder, lines = case
    got = sorted(tuple(r) for r in manifests.manifest_quarantine(spark, folder).collect())
    assert got == ref.quarantine(lines)


def test_validation_report(spark, case):
    folder, lines = case
    got = sorted(tuple(r) for r in manifests.manifest_validation_report(spark, folder).collect())
    assert got == ref.validation_report(lines)
    for row in got:
        assert row[3] + row[4] + row[5] + row[6] == row[2] - 1


def test_duplicate_files(spark, case):
    folder, lines = case
    got = sorted(tuple(r) for r in manifests.duplicate_manifest_files(spark, folder).collect())
    assert got == ref.duplicate_files(lines)


@pytest.mark.parametrize("labelled", [True, False])
def test_ingest(spark, case, labelled):
    folder, lines = case
    table = "passengers" if labelled else "unlabelled_passengers"
    start = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    query = manifests.manifest_ingest if labelled else manifests.manifest_ingest_unlabelled
    got = sorted((tuple(_norm(v) for v in r) for r in query(spark, folder).collect()), key=str)
    expected = sorted((tuple(_norm(v) for v in r) for r in ref.ingest(start, lines, labelled)), key=str)
    assert got == expected


def test_change_log(spark, case):
    folder, lines = case
    start = {}
    for row in pq.read_table(os.path.join(folder, "passengers.parquet")).to_pylist():
        start.setdefault(row["PassengerId"], row)
    expected = []
    for pid, (key, rec) in ref.winners(lines, True).items():
        if pid not in start:
            continue
        changed = [c for c in PASSENGER_COLUMNS if c != "PassengerId" and start[pid][c] != rec[c]]
        if changed:
            expected.append((pid, changed, key[2], key[0].replace(tzinfo=None)))
    got = [(r[0], list(r[1]), r[2], r[3].replace(tzinfo=None)) for r in manifests.manifest_change_log(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_inferred_types(spark, case):
    folder, lines = case
    got = sorted((tuple(r) for r in manifests.csv_infer_types(spark, folder).collect()), key=str)
    assert got == ref.inferred_types(lines)
