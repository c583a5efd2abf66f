"""Manifest rules on a handful of landed lines built here (all names and values made up)."""

import datetime as dt

import pytest

from tabular_insights.functions.csvtext import split_csv_fields
from tabular_insights.functions.numeric import parse_integer
from tabular_insights.plans import manifests
from tabular_insights.plans.passengers import PASSENGER_SCHEMA

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
UNLABELLED_HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


# (file, created, received, lines)
FILES = [
    # Created on day 5 but landed late, after the day-6 file.
    ("m_late.csv", t(5), t(9), [HEADER, '1,1,1,"Ash, Miss. Ada",female,30,0,0,PC 1,80.5,B1,C']),
    ("m_new.csv", t(6), t(6, 1), [HEADER + "\r", '1,1,1,"Ash, Miss. Ada",female,31,0,0,PC 1,80.5,B1,C\r',
                                  '1,1,1,"Ash, Miss. Ada",female,31,0,0,PC 1,80.5,B1,C\r']),
    ("m_bad.csv", t(7), t(7, 1), [
        HEADER,
        "",                                                    # blank
        '3,0,3,"Cedar, Mr. Cal",male',                         # cut short
        '4,0,3,"Dale, Mr. Dan",male,20,0,0,304,8.05,,S,',      # trailing extra comma
        '5,0,3,"Elm, Mr. Eli",male,abt 30,0,0,305,7.25,,Q',    # age not a number
        '6,0,3,,male,22,0,0,306,7.9,,S',                       # name missing
        '7,1,2,"Gum ""G"", Master. Gus",male,10,1,2,A/4 7,24,,S',
    ]),
    ("u_one.csv", t(8), t(8, 1), [UNLABELLED_HEADER, '900,3,"Ivy, Mr. Ian",male,,0,0,309,7.75,,S']),
    ("m_bad_resend.csv", t(7), t(8, 2), None),  # same lines as m_bad.csv
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = []
    for name, created, received, lines in FILES:
        lines = lines if lines is not None else FILES[2][3]
        rows += [(name, i + 1, line, created, received) for i, line in enumerate(lines)]
    path = tmp_path_factory.mktemp("landed")
    schema = "file_name string, line_no bigint, line string, created_at timestamp, received_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path / "manifest_lines.parquet"))
    start = [(1, 1, 1, "Ash, Miss. Ada", "female", 29.0, 0, 0, "PC 1", 80.5, "B1", "C"),
             (2, 0, 3, "Birch, Mr. Bo", "male", 40.0, 0, 0, "302", 7.0, None, "S")]
    spark.createDataFrame(start, PASSENGER_SCHEMA).write.parquet(str(path / "passengers.parquet"))
    unl = [(900, 3, "Ivy, Mr. Ian", "male", 50.0, 0, 0, "309", 7.75, None, "S")]
    spark.createDataFrame(unl, "PassengerId long, Pclass int, Name string, Sex string, Age double, SibSp int, "
                               "Parch int, Ticket string, Fare double, Cabin string, Embarked string") \
        .write.parquet(str(path / "unlabelled_passengers.parquet"))
    return str(path)


def test_reasons(spark, folder):
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in manifests.manifest_quarantine(spark, folder).collect()}
    for f in ("m_bad.csv", "m_bad_resend.csv"):
        assert got[(f, 3)] == "field_count" and got[(f, 4)] == "field_count"
        assert got[(f, 5)] == "bad_number" and got[(f, 6)] == "missing_required"
    assert len(got) == 8


def test_report_counts(spark, folder):
    got = {r["file_name"]: r for r in manifests.manifest_validation_report(spark, folder).collect()}
    bad = got["m_bad.csv"]
    assert (bad["lines"], bad["blank"], bad["valid"], bad["wrong_field_count"], bad["bad_value"]) == (7, 1, 1, 2, 2)
    assert got["m_new.csv"]["repeated"] == 1 and got["m_new.csv"]["valid"] == 2


def test_typed_fields_and_quotes(spark, folder):
    rows = {(r["file_name"], r["line_no"]): r for r in manifests.manifest_parse_typed(spark, folder).collect()}
    gus = rows[("m_bad.csv", 7)]
    assert gus["Name"] == 'Gum "G", Master. Gus' and gus["Fare"] == 24.0 and gus["bad_fields"] == 0
    assert rows[("m_bad.csv", 5)]["Age"] is None and rows[("m_bad.csv", 5)]["bad_fields"] == 1
    assert rows[("m_new.csv", 2)]["Embarked"] == "C"  # the carriage return is gone


def test_late_file_never_overrides_a_newer_version(spark, folder):
    got = {r["PassengerId"]: r for r in manifests.manifest_ingest(spark, folder).collect()}
    assert got[1]["Age"] == 31.0 and got[1]["updated_from"] == "m_new.csv"
    assert got[2]["updated_from"] is None and got[2]["Age"] == 40.0
    assert got[7]["updated_from"] == "m_bad_resend.csv"  # same creation time; the resent copy landed later
    assert set(got) == {1, 2, 7}


def test_unlabelled_files_go_to_the_unlabelled_manifest(spark, folder):
    got = {r["PassengerId"]: r for r in manifests.manifest_ingest_unlabelled(spark, folder).collect()}
    assert set(got) == {900} and got[900]["Age"] is None and got[900]["updated_from"] == "u_one.csv"


def test_change_log_and_copies(spark, folder):
    log = {r["PassengerId"]: list(r["changed"]) for r in manifests.manifest_change_log(spark, folder).collect()}
    assert log == {1: ["Age"]}
    copies = [tuple(r) for r in manifests.duplicate_manifest_files(spark, folder).collect()]
    assert copies == [("m_bad_resend.csv", "m_bad.csv", 7)]


@pytest.mark.parametrize(
    ("line", "fields"),
    [  # lines made up for the test
        ('1,ab"c,d"e,2', ["1", 'ab"c,d"e', "2"]),
        ('1,"never closed, 2, 3', ["1", '"never closed, 2, 3']),
        ('1,"' + "x" * 200_000 + '",2', ["1", "x" * 200_000, "2"]),
        ('"a ""b"", c",', ['a "b", c', None]),
    ],
)
def test_quotes_anywhere_hide_commas(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(split_csv_fields("line")).first()[0]
    assert got == fields


def test_numbers_are_not_trimmed(spark):
    row = spark.createDataFrame([("12\n", "12\r", "12")], "a string, b string, c string").select(parse_integer("a"), parse_integer("b"), parse_integer("c")).first()
    assert tuple(row) == (None, None, 12)
