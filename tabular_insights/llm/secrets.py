"""Scanning text for credentials, with a random forest that removes false positives.

One pattern finds candidates: known key formats, values assigned to credential names, and long
unbroken strings. Most long strings are harmless, so a random forest trained on labelled findings judges
each candidate by its length, changes of character class, dictionary coverage, path and neighbouring
words. All of it is DataFrame expressions and Spark's own forest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = "password|passwd|pwd|secret|token|api_?key"
#: What a name may consist of: the characters of long strings but "=", so that a path before a name doesn't hide it.
_PART = "[A-Za-z0-9+/_-]"
_ASSIGN = r"(?:\\?[\"'])?\s*+[=:]"
#: A name with a credential word anywhere in it, up to its value. Both are looked for from the name's start only, so long names take linear time.
ASSIGNED = rf"(?={_PART}++{_ASSIGN})(?={_PART}*?(?i:{NAMES})){_PART}++{_ASSIGN}[=:]?>?\s*+(?:\\?[\"'])?(?=[^\s\"']{{6}})"
#: What comes before a password in a URL, and before a token in a header.
URL_USER, BEARER = r"://[^\s/:@\"']*+:", r"\b(?i:bearer)\s++"
PRIVATE_KEY = "-----BEGIN (?:[A-Z0-9]++ )*?PRIVATE KEY-----"
LEAD = rf"{ASSIGNED}|{URL_USER}|{BEARER}"
CANDIDATE = rf"\bAKIA[0-9A-Z]{{16}}\b|{PRIVATE_KEY}|{URL_USER}[^\s/@\"']++(?=@)|{BEARER}(?=[A-Za-z0-9._~+/=-]{{8}})[A-Za-z0-9._~+/=-]++|(?<!{_PART}){ASSIGNED}[^\s\"']++|(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{20,}}+"
CONTEXT = 40
#: Labelled findings that the forest is trained on, about; chosen by a hash of the text.
FINDINGS = 20_000
#: Words of the dictionary, the commonest ones around the findings.
DICTIONARY_WORDS = 300
FEATURES = ["length", "changes", "digits", "dictionary", "named", "hashed", "test_path"]


@dataclass(frozen=True)
class SecretModel:
    forest: PipelineModel | None
    dictionary: str  # a pattern of common words
    constant: float = 0.5  # the score of every candidate where there is no forest


def candidates(docs: DataFrame, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate, with all columns of ``docs`` but the text, and ``nth``, ``found``, ``value``, ``before``, ``after``, ``path``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c not in (text_col, "nth", "found", "value", "before", "after", "path")]
    cut = docs.select(*others, F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("hits"), text.alias("_text"))
    cut = cut.where(F.size("hits") > 0).withColumn("between", F.split("_text", CANDIDATE, -1))
    rows = cut.select(*others, "path", "between", F.posexplode("hits").alias("nth", "found"))
    value = F.regexp_replace("found", f"^(?:{LEAD})", "")
    return rows.select(
        *others, "path", "nth", "found", value.alias("value"),
        F.right(F.get("between", F.col("nth")), F.lit(CONTEXT)).alias("before"), F.left(F.get("between", F.col("nth") + 1), F.lit(CONTEXT)).alias("after"),
    )


def _features(found: DataFrame, dictionary: str) -> DataFrame:
    """The forest's inputs; none of them is ever null."""
    share = lambda pattern: F.length(F.regexp_replace(F.lower("value"), pattern, "")) / F.greatest(F.length("value"), F.lit(1))
    near = F.lower(F.concat_ws(" ", "before", F.col("found").substr(F.lit(1), F.length("found") - F.length("value"))))
    changes = F.regexp_count("value", F.lit(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"))
    flag = lambda c: c.cast("double")
    return (
        found.withColumn("length", flag(F.length("value")))
        .withColumn("changes", changes / F.greatest(F.length("value"), F.lit(1)))
        .withColumn("digits", 1 - share("[0-9]"))
        .withColumn("dictionary", 1 - share(dictionary))
        .withColumn("named", flag((F.col("found") != F.col("value")) | near.rlike(rf"({NAMES}|credential|login|key)\W*$")))
        .withColumn("hashed", flag(near.rlike(r"(commit|checksum|sha\d*|md5|digest|hash|revision|uuid)\W*$")))
        .withColumn("test_path", flag(F.lower("path").rlike("test|example|sample|mock|fixture|docs?/")))
    )


def fit_secrets(findings: DataFrame, most: int = FINDINGS, dictionary_words: int = DICTIONARY_WORDS) -> SecretModel:
    """Train on ``findings``: ``text`` around one finding, its ``path``, the finding's ``value`` and ``secret``, true or false.

    About ``most`` of them are used. Rows with a null text, value or label teach nothing, nor do values that
    are no candidates, which the forest is never asked about. The dictionary is the commonest
    ``dictionary_words`` around them. Findings that are all secrets, or all harmless, make every candidate one; without
    any finding, each is reported with a score of 0.5."""
    findings = findings.dropna(subset=["text", "value", "secret"])
    share = min(1.0, most / max(1, findings.count()))
    findings = findings.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0 < share)
    found = candidates(findings.withColumnRenamed("value", "marked"), "text", "path").where(F.col("found").contains(F.col("marked"))).persist()
    words = found.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"(?<!\S)\p{L}{3,}"), F.lit(0))).alias("word"))
    common = [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(dictionary_words).collect()]
    dictionary = "|".join(sorted(common, key=lambda w: (-len(w), w))) or "(?!)"
    rows = _features(found, dictionary).withColumn("label", F.col("secret").cast("double"))
    labels = [r.label for r in rows.select("label").distinct().collect()]
    if len(labels) < 2:
        found.unpersist()
        return SecretModel(None, dictionary, labels[0] if labels else 0.5)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=11, probabilityCol="odds", predictionCol="guess", rawPredictionCol="votes").fit(assemble.transform(rows))
    found.unpersist()
    return SecretModel(PipelineModel([assemble, forest]), dictionary)


def scan_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every text with the forest's judgement: ``doc_id``, ``nth`` (its number in the text), ``kind``,
    ``masked`` (its first four characters), ``value_sha256``, ``score`` (0 to 1) and ``secret`` (0.5 or more).

    Null and empty texts have no candidates and no rows. Repeated rows are scanned each. There is no shuffle."""
    found = candidates(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(path_col).alias("source")))
    judged = model.forest.transform(_features(found, model.dictionary)) if model.forest else found
    starts = {"AKIA": "access key", "-----": "private key", "://": "url password"}
    kind: Column = F.coalesce(*(F.when(F.col("found").startswith(start), name) for start, name in starts.items()), F.when(F.col("found").rlike(f"^{BEARER}"), "bearer token"))
    kind = F.coalesce(kind, F.when(F.col("found") != F.col("value"), "assigned value"), F.lit("long string"))
    score = vector_to_array("odds")[1] if model.forest else F.lit(float(model.constant))
    return judged.select(
        "doc_id", "nth", kind.alias("kind"), F.concat(F.left("value", F.lit(4)), F.lit("...")).alias("masked"),
        F.sha2("value", 256).alias("value_sha256"), score.alias("score"), (score >= 0.5).alias("secret"),
    )
