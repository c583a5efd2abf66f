"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One binary classifier per bit (naive Bayes over
byte trigrams) says on which side of the bit a text lies, and the text gets the language
whose codeword costs the least logistic loss, bits counting by how well they separate the
languages. One wrong bit therefore rarely changes the answer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.textbytes import ALNUM, LOWER, slices, utf8

FEATURES = 1 << 14
#: Texts per language that the classifiers learn from, about; chosen by a hash of the id.
TRAINING_TEXTS = 4000
#: Evidence saturates: a longer text counts as this many trigrams.
SATURATION = 60
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # bits x features: log odds of each trigram
    reliability: np.ndarray  # per bit


def codewords(n: int) -> np.ndarray:
    """Codewords of -1 and 1 for n languages: every two-sided split of up to six languages,
    and for more of them 12 log2 n balanced splits drawn from a fixed seed, the draw with the
    greatest least distance out of 50."""
    if n < 2:
        return np.ones((n, 1))
    if n <= 6:
        split = np.arange(1, 1 << (n - 1))
        return np.where((split >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    draw, bits = np.random.default_rng(7), int(np.ceil(12 * np.log2(n)))
    side = np.where(np.arange(n) % 2, 1.0, -1.0)
    codes = [np.stack([draw.permutation(side) for _ in range(bits)], axis=1) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(n)))


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts back to back (other than letters counts as space), and where each text's begin and end."""
    data, offsets = utf8(texts)
    letters = LOWER[data]
    letters = np.where(ALNUM[letters] & ((letters < 48) | (letters > 57)), letters, np.uint8(32)).astype(np.uint32)
    code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:] if len(letters) > 2 else np.zeros(0, np.uint32)
    feature = (code * np.uint32(2654435761)) >> np.uint32(32 - 14)
    first = np.minimum(offsets[:-1], len(feature))
    return feature, first, np.maximum(first, np.minimum(offsets[1:] - 2, len(feature)))


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn the languages named in ``lang_col`` from about ``per_language`` texts of each.

    Rows without text or language teach nothing. Trigrams are counted where the texts
    lie; the driver receives at most one count per language and trigram bucket."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((1, FEATURES), np.float32), np.ones(1))
    buckets = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))])
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003.0
    number = F.array_position(F.array(*map(F.lit, languages)), F.col(lang_col)) - 1
    sample = labelled.where(draw < buckets[F.col(lang_col)]).select(number.cast("int").alias("language"), F.col(text_col).alias("text"))

    def count(batches):
        total = np.zeros((len(languages), FEATURES), np.int64)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                feature, first, last = _trigrams(batch.column(1).slice(a, b - a))
                for language, i, j in zip(batch.column(0).slice(a, b - a).to_pylist(), first, last):
                    total[language] += np.bincount(feature[i:j], minlength=FEATURES)
        language, bucket = np.nonzero(total)
        yield pa.record_batch([pa.array(language), pa.array(bucket), pa.array(total[language, bucket])], ["language", "bucket", "n"])

    counts = np.full((len(languages), FEATURES), 0.5)
    for row in sample.mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n")).toLocalIterator():
        counts[row[0], row[1]] += row[2]
    share = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if len(languages) == 1:
        return LanguageModel(languages, codes, np.zeros((1, FEATURES), np.float32), np.ones(1))
    ones, minus = (np.where(codes.T == side, 1.0, 0.0) for side in (1, -1))
    weights = np.log((ones @ share) / ones.sum(axis=1, keepdims=True)) - np.log((minus @ share) / minus.sum(axis=1, keepdims=True))
    # a bit is as good as the margin that its weakest language can expect
    margin = (codes * (share @ weights.T)).min(axis=0)
    return LanguageModel(languages, codes, weights.astype(np.float32), np.clip(margin, 0.05, None) / np.clip(margin, 0.05, None).mean())


def decode_languages(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: index of the nearest codeword, its probability, and the lead over the next one."""
    feature, first, last = _trigrams(texts)
    margins = np.zeros((len(texts), len(model.weights)))
    for bit, weight in enumerate(model.weights):
        sums = np.concatenate([[0.0], np.cumsum(weight[feature], dtype=np.float64)])
        margins[:, bit] = sums[last] - sums[first]
    seen = np.maximum(last - first, 1)
    margins *= (np.minimum(seen, SATURATION) / seen)[:, None]
    loss = np.stack([(np.logaddexp(0, -margins * code) * model.reliability).sum(axis=1) for code in model.codewords], axis=1)
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    likely /= likely.sum(axis=1, keepdims=True)
    ranked = np.sort(likely, axis=1)
    best = likely.argmax(axis=1)
    return best, ranked[:, -1], ranked[:, -1] - (ranked[:, -2] if len(model.languages) > 1 else 0)


def language_of(text: Column, model: LanguageModel, least_lead: float = 0.5) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (two codewords are about equally near).

    Null text, text without a letter and an empty model give ``und`` with score 0. Texts of
    fewer than three bytes say nothing; they get the first language, and are ambiguous."""
    kind = "lang_pred string, score double, ambiguous boolean"
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))

    def predict(texts: pa.Array) -> pa.Array:
        parts = [decode_languages(model, texts.slice(a, b - a)) for a, b in slices(texts)]
        best, score, lead = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int),) * 3
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score, pa.float64()), pa.array(lead < least_lead)], ["lang_pred", "score", "ambiguous"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.arrow_udf(predict, kind)(text)).otherwise(unknown)
