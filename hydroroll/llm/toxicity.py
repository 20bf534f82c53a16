"""Toxicity scores from boosted trees over dense features of whole texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hydroroll.llm.tables import measured, set_aside, small_batches
from hydroroll.llm.words import WordNumbers
from hydroroll.sources.tables import stored

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros su".split()
)
#: Characters that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
PLAIN = re.compile(r"[^\w]|_|\d")
FEATURES = ("hits", "density", "strength", "kinds", "near_reader", "capitals", "punctuation", "disguised")


def plain_word(word: str) -> str:
    """A word in lower case without its punctuation; in a word that mixes letters with signs, signs become the letters they stand for."""
    word = word.lower().strip(".,;:!?\"'()[]…«»¡¿-")
    return word if word.isalpha() else PLAIN.sub("", word.translate(DISGUISE) if PLAIN.sub("", word) else word)


def terms(word: str) -> list[str]:
    """What the lexicon may list of a plain word: itself, and its beginnings for the sake of inflected forms."""
    return [word, *(f"{word[:n]}*" for n in (4, 5, 6, 7) if len(word) >= n)]


def term_counts(docs: DataFrame) -> DataFrame:
    """(term, toxic, clean): in how many of ``docs`` (text, toxic) of either label each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def total() -> pa.RecordBatch:
            names = list(found[True] | found[False])
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([found[k][t] for t in names], pa.int64()) for k in (True, False))], ["term", "toxic", "clean"])

        for batch in small_batches(batches):
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = {plain_word(w) for w in set((text or "").split())}
                found[toxic == 1].update({t for w in words if w for t in terms(w)})
            if len(found[False]) > 500_000:
                yield total()
                found = {True: Counter(), False: Counter()}
        yield total()

    return docs.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(docs: DataFrame, most_terms: int = 5000) -> dict[str, float]:
    """Terms with their log odds that occur in toxic texts more often than chance explains.

    By Chernoff's bound, a term in n texts, k of them toxic, has a chance of
    at most exp(-n KL(k/n, base rate)) to be so toxic. That times the number
    of terms must stay below a hundredth, and four in five of the texts must
    be toxic.
    """
    counts = stored(term_counts(docs), "toxic-terms")
    all_terms = counts.count()
    toxic, n = docs.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < n:
        return {}
    base = toxic / n
    share, texts = F.col("toxic") / (F.col("toxic") + F.col("clean")), F.col("toxic") + F.col("clean")
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    surprise = texts * (share * F.log(share / base) + rest)
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - math.log(toxic / (n - toxic))
    chosen = counts.where((F.col("toxic") > 0) & (share >= 0.8) & (surprise > math.log(100 * max(1, all_terms)))).orderBy(F.desc(surprise), "term").limit(most_terms)
    return {row["term"]: row["odds"] for row in chosen.select("term", odds.alias("odds")).collect()}


class MarkedWords(WordNumbers):
    """For each word: lexicon strength, letters, capitals, punctuation, whether it addresses the reader, whether it is disguised."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        super().__init__()

    def forget(self) -> None:
        super().forget()
        self.marks = np.zeros((0, 6))

    def learn(self, words: list[str]) -> None:
        rows = []
        for word in words:
            plain = plain_word(word)
            strength = max((self.lexicon.get(t, 0.0) for t in terms(plain)), default=0.0) if plain else 0.0
            letters, capitals = sum(map(str.isalpha, word)), sum(map(str.isupper, word))
            inner = word.strip(".,;:!?\"'()[]…«»¡¿-")
            disguised = bool(letters) and not inner.replace("'", "").replace("-", "").isalpha()
            rows.append((strength, letters, capitals, sum(c in "!?" for c in word), plain in SECOND_PERSON, disguised))
        self.marks = np.concatenate([self.marks, np.array(rows, float).reshape(-1, 6)])


def dense_features(marks: np.ndarray, words: np.ndarray, reach: int = 5) -> list[float]:
    """The ``FEATURES`` of one text from the marks and the numbers of its words; all 0 without words."""
    n = len(marks)
    if not n:
        return [0.0] * len(FEATURES)
    hits = np.flatnonzero(marks[:, 0])
    readers = np.concatenate([[0], np.cumsum(marks[:, 4])])
    near = readers[np.minimum(hits + reach + 1, n)] > readers[np.maximum(hits - reach, 0)]
    _, letters, capitals, signs, _, disguised = marks.sum(axis=0)
    return [len(hits), len(hits) / n, marks[hits, 0].sum(), len(np.unique(words[hits])), near.sum() / n, capitals / max(letters, 1), signs / n, disguised / n]


def with_features(docs: DataFrame, name: str, lexicon: dict[str, float]) -> DataFrame:
    def start() -> Callable[[list], dict]:
        marked = MarkedWords(lexicon)

        def measure(texts: list[str | None]) -> dict:
            words = [(t or "").split() for t in texts]
            found = marked.look_up(list(chain.from_iterable(words)))
            parts = np.split(found, np.cumsum([len(w) for w in words])[:-1]) if words else []
            rows = [dense_features(marked.marks[p], p) for p in parts]
            return dict(zip(FEATURES, zip(*rows), strict=True))

        return measure

    return measured(docs, "text", name, StructType([StructField(f, DoubleType()) for f in FEATURES]), start)


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: Transformer | None
    calibration: Transformer | None
    base_rate: float


def assembled(rows: DataFrame, struct: str) -> DataFrame:
    """``rows`` with the features of ``struct`` as a vector, for Spark ML."""
    flat = rows.select("*", *(F.col(f"{struct}.{f}").alias(f"f_{f}") for f in FEATURES))
    return VectorAssembler(inputCols=[f"f_{f}" for f in FEATURES], outputCol="features").transform(flat)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 40_000, most_terms: int = 5000) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``most_rows`` labelled texts are used, chosen by a hash of their
    id. A quarter of them calibrates the trees' scores by isotonic
    regression, the others grow the lexicon, of ``most_terms`` at most, and the trees. Rows with a null
    label are left out. Unless both parts have texts of either label, the
    model gives every text the share of toxic labels.
    """
    labels = labels.where("toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = stored(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows), "toxicity-labels")
    texts = stored(docs.select("doc_id", "text").join(chosen, "doc_id").withColumn("calibrate", F.pmod(F.xxhash64("doc_id", F.lit(3)), 4) == 0), "toxicity-texts")
    grow = texts.where("not calibrate")
    lexicon = learn_lexicon(grow, most_terms)
    both = texts.groupBy("calibrate").agg(F.min("toxic").alias("low"), F.max("toxic").alias("high")).where("low = 0 and high = 1").count() == 2
    base = texts.agg(F.avg("toxic")).first()[0] or 0.0
    if not both:
        return ToxicityModel(lexicon, None, None, base)
    rows = stored(with_features(texts, "f", lexicon).select("calibrate", F.col("toxic").cast("double").alias("label"), "f"), "toxicity-features")
    rows = assembled(rows.coalesce(8), "f").select("calibrate", "label", "features")
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=5).fit(rows.where("not calibrate"))
    scored = trees.transform(rows.where("calibrate")).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="raw", predictionCol="score").fit(scored), base)


def scored(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """``docs`` (text, ...) with the column ``name``: the chance from 0 to 1 that the text is toxic. A null text counts as empty."""
    if model.trees is None:
        return docs.withColumn(name, F.lit(model.base_rate))
    docs, with_own_names = set_aside(docs, "text")
    rows = assembled(with_features(docs, "_features", model.lexicon).select(F.struct(*docs.columns).alias("doc"), F.col("_features").alias("f")), "f")
    raw = model.trees.transform(rows).select("doc", vector_to_array("probability")[1].alias("raw"))
    return with_own_names(model.calibration.transform(raw).select("doc.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias(name)))
