"""A plain-Python statement of the manifest rules, used to check the Spark plans.

It reads the landed lines with pyarrow and applies the rules line by line:
a left-to-right scan splits fields on commas outside double quotes.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

PASSENGER_COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
                     "Cabin", "Embarked"]
INTEGERS = {"PassengerId": 64, "Survived": 32, "Pclass": 32, "SibSp": 32, "Parch": 32}
DECIMALS = {"Age", "Fare"}
REQUIRED = ["PassengerId", "Pclass", "SibSp", "Parch", "Name", "Sex", "Ticket"]
INT_RE = re.compile(r"-?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def split(text: str) -> list[str | None]:
    raw, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            raw.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    raw.append("".join(cur))
    out = []
    for f in raw:
        if f == "":
            out.append(None)
        elif len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            out.append(f[1:-1].replace('""', '"'))
        else:
            out.append(f)
    return out


def as_int(text, bits):
    if text is None or not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def as_double(text):
    if text is None or not DEC_RE.fullmatch(text):
        return None
    return float(text)


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def load(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/manifest_lines.parquet").to_pylist()


def headers(lines):
    return {r["file_name"]: split(strip_cr(r["line"])) for r in lines if r["line_no"] == 1}


def classify(lines):
    """(row, header, fields, reason) for every data line; reason 'blank' for blank lines."""
    hdrs = headers(lines)
    out = []
    for r in lines:
        if r["line_no"] == 1:
            continue
        text = strip_cr(r["line"])
        header = hdrs.get(r["file_name"])
        if text == "":
            out.append((r, header, None, "blank"))
            continue
        fields = split(text)
        if header is None or len(fields) != len(header):
            out.append((r, header, fields, "field_count"))
            continue
        named = dict(zip(header, fields))
        required = REQUIRED + (["Survived"] if "Survived" in header else [])
        if any(named.get(c) is None for c in required):
            out.append((r, header, fields, "missing_required"))
            continue
        bad = any(named.get(c) is not None and as_int(named[c], b) is None for c, b in INTEGERS.items() if c in header)
        bad = bad or any(named.get(c) is not None and as_double(named[c]) is None for c in DECIMALS if c in header)
        out.append((r, header, fields, "bad_number" if bad else None))
    return out


def typed_record(header, fields):
    named = dict(zip(header, fields))
    rec, bad = {}, 0
    for c in PASSENGER_COLUMNS:
        text = named.get(c)
        if c in INTEGERS:
            v = as_int(text, INTEGERS[c])
        elif c in DECIMALS:
            v = as_double(text)
        else:
            v = text
        if text is not None and v is None:
            bad += 1
        rec[c] = v
    return rec, bad


def quarantine(lines):
    return sorted((r["file_name"], r["line_no"], r["line"], reason) for r, _, _, reason in classify(lines)
                  if reason not in (None, "blank"))


def validation_report(lines):
    hdrs = headers(lines)
    per = defaultdict(lambda: {"lines": 0, "blank": 0, "valid": 0, "wrong_field_count": 0, "bad_value": 0, "repeated": 0})
    for r in lines:
        per[r["file_name"]]["lines"] += 1
    for r, _, _, reason in classify(lines):
        p = per[r["file_name"]]
        key = {"blank": "blank", None: "valid", "field_count": "wrong_field_count"}.get(reason, "bad_value")
        p[key] += 1
    seen = defaultdict(set)
    for r in sorted(lines, key=lambda x: (x["file_name"], x["line_no"])):
        text = strip_cr(r["line"])
        if r["line_no"] > 1 and text != "" and text in seen[r["file_name"]]:
            per[r["file_name"]]["repeated"] += 1
        seen[r["file_name"]].add(text)
    return sorted(
        (f, len(hdrs[f]) if f in hdrs else None, p["lines"], p["blank"], p["valid"], p["wrong_field_count"],
         p["bad_value"], p["repeated"]) for f, p in per.items()
    )


def winners(lines, labelled: bool):
    best = {}
    for r, header, fields, reason in classify(lines):
        if reason is not None or ("Survived" in header) != labelled:
            continue
        rec, _ = typed_record(header, fields)
        key = (r["created_at"], r["received_at"], r["file_name"], r["line_no"])
        pid = rec["PassengerId"]
        if pid not in best or key > best[pid][0]:
            best[pid] = (key, rec)
    return best


def ingest(start_rows, lines, labelled: bool):
    cols = PASSENGER_COLUMNS if labelled else [c for c in PASSENGER_COLUMNS if c != "Survived"]
    table = {}
    for row in start_rows:
        table.setdefault(row["PassengerId"], (None, {c: row[c] for c in cols}))
    for pid, (key, rec) in winners(lines, labelled).items():
        table[pid] = (key[2], {c: rec[c] for c in cols})
    return [(src, *[rec[c] for c in cols]) for src, rec in table.values()]


def duplicate_files(lines):
    content = defaultdict(dict)
    for r in lines:
        content[r["file_name"]][r["line_no"]] = r["line"]
    groups = defaultdict(list)
    for f, body in content.items():
        groups[tuple(sorted(body.items()))].append(f)
    out = []
    for members in groups.values():
        first = min(members)
        out += [(f, first, len(content[f])) for f in members if f != first]
    return sorted(out)


def inferred_types(lines):
    hdrs = headers(lines)
    values = defaultdict(list)
    for r, header, fields, reason in classify(lines):
        if reason in ("blank", "field_count"):
            continue
        for i, v in enumerate(fields):
            if v is not None:
                values[(r["file_name"], i)].append(v)
    out = []
    for f, header in hdrs.items():
        for i, name in enumerate(header):
            vs = values.get((f, i), [])
            if vs and all(as_int(v, 32) is not None for v in vs):
                kind = "int"
            elif vs and all(as_int(v, 64) is not None for v in vs):
                kind = "bigint"
            elif vs and all(as_double(v) is not None for v in vs):
                kind = "double"
            else:
                kind = "string"
            out.append((f, i + 1, name, kind))
    return sorted(out, key=str)
