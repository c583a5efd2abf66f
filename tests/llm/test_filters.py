"""Language, toxicity, licence, URL and secret operators on small rows (all texts made up for the tests)."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.llm import language_id, licenses, secrets, toxicity, url_rules

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "123 456"), (5, "word"), (5, "word"), (6, "long text " * 30_000)]


def prose(words, n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(n))


ENGLISH = "the and that with have this from they which would there their about".split()
GERMAN = "der und dass mit haben diese von sie welche würde dort ihre über".split()


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 6, 9, 30):
        codes = language_id.codewords(n)
        apart = (codes[:, None] != codes[None]).sum(axis=2) + np.eye(n) * 999
        assert apart.min() >= (1 if n == 2 else codes.shape[1] // 4)


def test_languages_are_told_apart(spark, make_docs):
    learn = make_docs([(i, prose(ENGLISH, 30, i)) for i in range(30)]).union(make_docs([(i, prose(GERMAN, 30, i)) for i in range(30, 60)], "de"))
    model = language_id.fit_languages(learn)
    test = make_docs([(100, prose(ENGLISH, 9, 7)), (101, prose(GERMAN, 9, 8)), *ODD])
    got = {r[0]: r[1] for r in test.select("doc_id", language_id.language_of(F.col("text"), model).alias("p")).collect()}
    assert (got[100]["lang_pred"], got[101]["lang_pred"]) == ("en", "de")
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[5]["lang_pred"] in ("en", "de")


def test_without_languages_all_is_unknown(make_docs):
    model = language_id.fit_languages(make_docs([]))
    assert make_docs(ODD).select(language_id.language_of(F.col("text"), model)["lang_pred"].alias("p")).distinct().collect() == [("und",)]


@pytest.mark.parametrize("common", [5, 256])
def test_nearest_examples_are_exact(monkeypatch, common):
    draw = np.random.default_rng(3)
    found = []
    for _ in range(500):
        terms = np.sort(draw.choice(40, draw.integers(1, 6), replace=False))
        weights = draw.random(len(terms)) + 0.1
        found.append((terms, weights / np.linalg.norm(weights)))
    term, example, weight = (np.concatenate(x) for x in ([t for t, _ in found], [np.full(len(t), i) for i, (t, _) in enumerate(found)], [w for _, w in found]))
    order = np.argsort(term, kind="stable")
    monkeypatch.setattr(toxicity, "COMMON", common)
    index = toxicity.build_index(np.arange(40), np.ones(40), np.arange(500), np.ones(500), np.bincount(term, minlength=40), example[order], weight[order], 0.1, 0.1)
    dense = np.zeros((500, 40))
    for i, (terms, weights) in enumerate(found):
        dense[i, terms] = weights
    for terms, weights in found[:60]:
        _, cosine = toxicity.nearest(index, terms, weights)
        query = np.zeros(40)
        query[terms] = weights
        assert np.allclose(cosine, np.sort(dense @ query)[::-1][: len(cosine)])


def test_toxic_words_decide(spark, make_docs):
    rows = [(i, prose(ENGLISH, 40, i) + (" vile rotten" if i % 5 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(999, 1), (3, None)], "doc_id long, toxic int")
    index = toxicity.fit_toxicity(make_docs(rows), labels)
    test = make_docs([(300, "They are ROTTEN and vile."), (301, prose(ENGLISH, 20, 1)), *ODD])
    got = {r[0]: r[1] for r in test.select("doc_id", toxicity.toxicity(F.col("text"), index)["score"]).collect()}
    assert got[300] >= 0.5 and all(0 <= got[i] < 0.5 for i in (301, 1, 2, 3, 4, 5, 6))
    kept = toxicity.drop_toxic(test, index)
    assert kept.columns == test.columns and kept.count() == test.count() - 1
    assert toxicity.fit_toxicity(make_docs([]), labels.limit(0)).prior == 0


@pytest.mark.parametrize("copies", [0, 150])
def test_half_of_the_labels_are_toxic(spark, make_docs, copies):
    rows = [(i, prose(ENGLISH, 40, i) + (" vile rotten" if i % 2 else "")) for i in range(200)]
    rows += [(1000 + i, "one harsh line") for i in range(copies)]
    labels = spark.createDataFrame([(i, int(i % 2 or i >= 1000)) for i, _ in rows], "doc_id long, toxic int")
    index = toxicity.fit_toxicity(make_docs(rows), labels)
    test = make_docs([(300, "They are ROTTEN and vile."), *((i, prose(ENGLISH, 40, i)) for i in range(301, 340)), *ODD[:4]])
    assert sorted(r.doc_id for r in toxicity.drop_toxic(test, index).collect()) == [1, 2, 3, 4, *range(301, 340)]


def test_copy_of_a_toxic_example_without_telling_words(spark, make_docs):
    rows = [(i, prose(GERMAN if i % 10 == 0 else ENGLISH, 40, i) + f" seltsam{i}") for i in range(200)]
    index = toxicity.fit_toxicity(make_docs(rows), spark.createDataFrame([(i, int(i in (20, 33))) for i in range(200)], "doc_id long, toxic int"))
    got = {r[0]: r[1] for r in make_docs(rows).select("doc_id", toxicity.toxicity(F.col("text"), index).alias("p")).collect()}
    assert [i for i in got if got[i]["score"] >= 0.5] == [20, 33]
    assert all(p["neighbours"][0]["id"] == i and p["neighbours"][0]["similarity"] > 0.999 for i, p in got.items())


@pytest.mark.parametrize("toxic", [1, 19])
def test_conflicting_labels_of_equal_texts_are_averaged(spark, make_docs, toxic):
    rows = [(i, [None, "", " .\n"][i % 3]) for i in range(20)] + [(100 + i, "Same words here") for i in range(4)] + [(i, prose(ENGLISH, 30, i)) for i in range(200, 260)]
    labels = [(i, int(i < toxic)) for i in range(20)] + [(100, 1), (101, 0), (102, 0), (103, 1)] + [(i, 0) for i in range(200, 260)]
    for shuffled in (labels, labels[::-1]):
        index = toxicity.fit_toxicity(make_docs(rows if shuffled is labels else rows[::-1]), spark.createDataFrame(shuffled, "doc_id long, toxic int"))
        got = {r[0]: r[1] for r in make_docs(rows).select("doc_id", toxicity.toxicity(F.col("text"), index)["score"]).collect()}
        assert {got[i] for i in range(20)} == {toxic / 21}
        assert got[100] == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(
    ("expression", "families", "permissive"),
    [("MIT", {"mit"}, True), ("MIT AND GPL-3.0", {"mit", "gpl"}, False), ("(GPL-2.0 WITH x) OR Apache-2.0 see file", {"gpl", "apache"}, True), ("", set(), False), ("OR )", set(), False), ("(MIT and", {"mit"}, True)],
)
def test_expressions(expression, families, permissive):
    assert licenses.evaluate(expression) == (families, permissive)


def test_license_scan(make_docs):
    text = "Under the MIT License.\nAlso the Apache  License!\nSPDX-License-Identifier: BSD-3-Clause\nmit license"
    got = {r[0]: r[1] for r in make_docs([(9, text), *ODD]).select("doc_id", licenses.license_scan(F.col("text"))).collect()}
    assert (got[9]["n_base"], got[9]["first_word"], got[9]["last_word"]) == (3, 2, 14)
    assert (got[9]["base_labels"], got[9]["labels"], got[9]["expressions"]) == ("apache,mit", "apache,bsd,mit", ["BSD-3-Clause"])
    assert (got[1]["n_words"], got[1]["labels"], got[1]["first_word"], got[6]["n_words"]) == (0, "", None, 60_000)


@pytest.mark.parametrize(("name", "family"), [("mitre", "mitre"), ("MIT-0", "mit"), ("GPLv3", "gpl"), ("LGPL-2.1+", "lgpl"), ("bsdiff", "bsdiff"), ("CC-BY-4.0", "cc-by")])
def test_whole_identifiers_name_a_family(name, family):
    found = licenses.scan(f"SPDX-License-Identifier: {name}")
    assert found["labels"] == family and (found["score"] == 1) == (family != name.lower())


def test_license_phrases_match_brute_force(make_docs):
    draw, phrases = random.Random(4), {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    parts = ["mit", "MIT", "license", "License,", "apache", "general", "public", "-", "licenses", "\u00e9mit", "\n", "GENERAL/public"]
    rows = [(i, " ".join(draw.choices(parts, k=draw.randint(0, 60)))) for i in range(150)]
    for r in make_docs(rows).select("text", licenses.license_scan(F.col("text")).alias("found")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(r.found)[:5] == want


def test_url_rules_match_brute_force(spark):
    draw = random.Random(5)
    hosts = [".".join(draw.choice(["a", "b", "net", "org"]) for _ in range(draw.randint(1, 4))) for _ in range(200)]
    pages = [(i, f"http://{h.upper()}{draw.choice(['', '/', '/x/', '/x/y?q', '#/x'])}") for i, h in enumerate(hosts)]
    pages += [(900, None), (901, ""), (902, "no scheme"), (903, "http://")]
    rules = [(draw.choice(hosts), draw.choice(["", "/", "/x/"]), draw.choice(["allow", "block"])) for _ in range(30)]
    frame = spark.createDataFrame([(*p, "h", "r") for p in pages], "page_id long, url string, host string, rule string")
    listed = spark.createDataFrame([*rules, (None, "/", "block"), ("", "", "block")], "host string, path string, verdict string")
    for pass_rules in (1000, 12):
        for r in url_rules.judge_urls(frame, listed, pass_rules=pass_rules).collect():
            fits = [(len(h + p), h + p) for h, p, _ in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
            assert (r.rule is None) == (not fits) and (not fits or len(r.rule) == max(fits)[0]), r
    assert url_rules.judge_urls(frame.limit(0), listed).count() == 0


def test_secrets_are_told_from_hashes(spark, make_docs):
    draw = random.Random(1)
    code = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    findings = []
    for i in range(120):  # credentials and hashes made up for the test
        value = code(40)
        findings.append((f"{prose(ENGLISH, 5, i)} {'token=' if i % 2 else 'commit '}{value} {prose(ENGLISH, 5, i + 1)}", None, value, bool(i % 2)))
    model = secrets.fit_secrets(spark.createDataFrame([*findings, (None, None, None, None)], "text string, path string, value string, secret boolean"))
    test = make_docs([(7, f"the token={code(40)} and commit {code(40)} end"), *ODD])
    got = sorted((r.doc_id, r.nth, r.secret) for r in secrets.scan_secrets(test, model).collect())
    assert got == [(7, 0, True), (7, 1, False)]


@pytest.mark.parametrize(
    ("text", "value"),
    [  # credentials made up for the test
        ("db_password: hunter22", "hunter22"), ("client_secret = abc123xyz", "abc123xyz"), ("secret_key = abc123xyz", "abc123xyz"),
        ('{"password": "hunter22"}', "hunter22"), ("clientSecret='abc123xyz'", "abc123xyz"), ("password => 'hunter22'", "hunter22"),
        ('"{\\"api_key\\": \\"hunter22\\"}"', "hunter22\\"), ("configuration/settings/DB_PASSWORD_MAIN      = hunter22", "hunter22"),
        ("postgres://admin:hunter22xyz@host", "hunter22xyz"), ("Authorization: Bearer abcdef123456", "abcdef123456"),
        ("password=hunter22", "hunter22"), ("token = \"0123456789abcdef0123456789abcdef\"", "0123456789abcdef0123456789abcdef"),
    ],
)
def test_values_assigned_to_credential_names(make_docs, text, value):
    found = secrets.candidates(make_docs([(1, f"set {text} here"), (2, "passwords are long: no value"), (3, "token_" * 50_000)])).where("doc_id < 3").collect()
    assert [(r.doc_id, r.value, r.before) for r in found if r.found != r.value] == [(1, value, found[0].before)]


def test_private_key_blocks_are_candidates(make_docs):
    # a header without a key, made up for the test
    found = secrets.candidates(make_docs([(1, "x -----BEGIN RSA PRIVATE KEY-----\nMIIB\n"), (2, "-----BEGIN PUBLIC KEY-----")])).collect()
    assert [(r.doc_id, r.value) for r in found] == [(1, "-----BEGIN RSA PRIVATE KEY-----")]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([False] * 3, 0.0), ([True] * 3, 1.0)])
def test_findings_of_one_kind_or_none(spark, make_docs, labels, score):
    rows = [(f"token={i}23456789 a", None, f"{i}23456789", label) for i, label in enumerate(labels)]
    model = secrets.fit_secrets(spark.createDataFrame(rows, "text string, path string, value string, secret boolean"))
    got = secrets.scan_secrets(make_docs([(1, "password=hunter22"), (2, None)]), model).collect()
    assert [(r.doc_id, r.score, r.secret) for r in got] == [(1, score, score >= 0.5)]


def test_held_out_findings(spark, make_docs):
    draw = random.Random(9)
    code = lambda n, of="0123456789abcdefXYZ": "".join(draw.choice(of) for _ in range(n))
    kinds = [  # credentials and harmless strings made up for the test
        (True, lambda: ("password=", code(12))), (True, lambda: ("token: ", code(40))), (True, lambda: ("db://app:", code(10))), (True, lambda: ("Bearer ", code(20))),
        (False, lambda: ("commit ", code(40, "0123456789abcdef"))), (False, lambda: ("sha256 ", code(64, "0123456789abcdef"))), (False, lambda: ("password=", draw.choice(["required", "changeme", "undefined"]))),
    ]
    rows = []
    for i in range(700):
        secret, make = kinds[i % len(kinds)]
        name, value = make()
        rows.append((f"{prose(ENGLISH, 6, i)} {name}{value}{'@host' if '//' in name else ''} {prose(ENGLISH, 6, -i)}", None, value, secret))
    model = secrets.fit_secrets(spark.createDataFrame(rows[:500], "text string, path string, value string, secret boolean"))
    flagged = {r.doc_id for r in secrets.scan_secrets(make_docs([(i, rows[i][0]) for i in range(500, 700)]), model).collect() if r.secret}
    wanted = {i for i in range(500, 700) if rows[i][3]}
    right = len(flagged & wanted)
    assert right / len(flagged) > 0.95 and right / len(wanted) > 0.95
