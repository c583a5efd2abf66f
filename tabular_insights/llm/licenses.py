"""Finding licence statements in text.

One Aho-Corasick automaton looks for notice phrases and identifier tags in a single pass
over a text's words. The expression after a tag (``MIT OR (Apache-2.0 AND BSD-3-Clause)``)
is put into postfix order by a shunting-yard parser and evaluated."""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases every scan looks for, and the licence family each one names.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices.
MORE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
#: Families of licence identifiers by their names; a version may follow (``gplv3``, ``MIT-0``).
FAMILIES = {"mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl", "bsd": "bsd", "cc-by": "cc-by", "cc0": "public-domain", "unlicense": "public-domain"}
#: Families whose terms let a text be reused with attribution at most.
PERMISSIVE = {"mit", "apache", "bsd", "public-domain"}

_SEPARATORS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_TAGGED = re.compile(r"spdx[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+license[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+identifier[ \t]*:?([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_IDENTIFIER = re.compile(rf"({'|'.join(FAMILIES)})(?=$|[-+.0-9]|v[0-9])")
_BINDS = {"or": 1, "and": 2, "with": 3}


def postfix(expression: str) -> list[str]:
    """The expression's identifiers and operators in postfix order; ``with`` binds most, then ``and``, then ``or``.

    Reading stops at the first token that can't continue the expression, such as prose after it;
    an operator without a right side and unclosed parentheses are ignored."""
    out, held, operand = [], [], False
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in _BINDS:
            if not operand:
                break
            while held and held[-1] != "(" and _BINDS[held[-1]] >= _BINDS[word]:
                out.append(held.pop())
            held.append(word)
            operand = False
        elif word == ")":
            if not operand or "(" not in held:
                break
            while (top := held.pop()) != "(":
                out.append(top)
        elif operand:
            break
        elif word == "(":
            held.append(word)
        else:
            out.append(token)
            operand = True
    while held and not operand:
        operand = held.pop() != "("
    return out + [x for x in reversed(held) if x != "("]


def family(identifier: str) -> str:
    """The family of a licence identifier; itself in lower case if none is known."""
    name = identifier.lower()
    known = _IDENTIFIER.match(name)
    return FAMILIES[known[1]] if known else name


def evaluate(expression: str) -> tuple[set[str], bool]:
    """The families an expression names, and whether it permits free reuse: either side of
    ``or`` will do, ``and`` needs both, and an exception after ``with`` changes nothing."""
    stack: list[tuple[set[str], bool]] = []
    for token in postfix(expression):
        if token in _BINDS and len(stack) > 1:
            (right, may), (left, can) = stack.pop(), stack.pop()
            stack.append((left, can) if token == "with" else (left | right, can and may if token == "and" else can or may))
        else:
            stack.append(({family(token)}, family(token) in PERMISSIVE))
    return stack[0] if stack else (set(), False)


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**MORE_PHRASES, **BASE_PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str) -> dict:
    """Everything :func:`license_scan` returns for one text."""
    words = text.encode("utf-8", "replace").translate(_SEPARATORS).split()
    joined = f" {b' '.join(words).decode()} "
    starts, base, more, tagged = [], set(), set(), False
    for end, (phrase, label) in _automaton().iter(joined):
        if phrase in BASE_PHRASES:
            starts.append(end - len(phrase) - 1)
            base.add(label)
        elif phrase == TAG:
            tagged = True
        else:
            more.add(label)
    expressions = [m.group(1).strip() for m in _TAGGED.finditer(text)] if tagged else []
    read = [evaluate(e) for e in expressions]
    labels = base | more | set().union(*(names for names, _ in read))
    # a tag with a known licence settles the matter; a notice nearly does; several families leave it open which one holds
    settled = any(names & set(FAMILIES.values()) for names, _ in read)
    score = 0.0 if not labels else 1.0 if settled else 0.5 + 0.4 / len(labels)
    first, last = (min(starts), max(starts)) if starts else (None, None)
    return {
        "n_words": len(words), "n_base": len(starts),
        "first_word": None if first is None else joined.count(" ", 0, first + 1) - 1,
        "last_word": None if last is None else joined.count(" ", 0, last + 1) - 1,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": score,
        "expressions": expressions, "permissive": all(may for _, may in read) if read else bool(labels) and labels <= PERMISSIVE,
    }


SCAN_TYPE = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, expressions array<string>, permissive boolean"


def license_scan(text: Column) -> Column:
    """A struct of what a text says about its licence.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: count, least and greatest word index of the base
    phrases' places; ``base_labels`` and ``labels``: families by base phrases, and by all phrases and tags;
    ``score``: how sure it is that the text states a licence; ``expressions``: as written after tags;
    ``permissive``: the text may be reused freely. Null text is empty: no words, no labels, score 0."""

    def found(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_py() or "") for t in texts], pa.struct([
            ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
            ("labels", pa.string()), ("score", pa.float64()), ("expressions", pa.list_(pa.string())), ("permissive", pa.bool_()),
        ]))

    return F.arrow_udf(found, SCAN_TYPE)(text)
