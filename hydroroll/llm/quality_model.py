"""A quality classifier without labels: heuristic labellers, reconciled by EM, teach a hashed linear scorer."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from hydroroll.llm.tables import measured
from hydroroll.llm.words import WordNumbers
from hydroroll.sources.tables import stored

#: Each labeller votes 1 for a good text, 0 for a bad one, and -1 if it can't tell.
LABELLERS = ("length", "capitals", "symbols", "endings", "variety", "repeats", "word_length")
BUCKETS = 1024


def shape(word: str) -> str:
    """The kinds of characters of a word in turn: capital, small letter, digit or the sign itself, runs written once."""
    kinds = ["X" if c.isupper() else "x" if c.isalpha() else "9" if c.isdigit() else c for c in word]
    return "".join(k for k, before in zip(kinds, ["", *kinds]) if k != before or k not in "Xx9")


class ShapedWords(WordNumbers):
    """For each word: its hashed shape, letters, capitals, symbols, whether it ends in two signs, and its length."""

    def forget(self) -> None:
        super().forget()
        self.marks = np.zeros((0, 6), np.int64)

    def learn(self, words: list[str]) -> None:
        rows = [
            (
                zlib.crc32(shape(w).encode()) % (BUCKETS - 1) + 1,
                sum(map(str.isalpha, w)),
                sum(map(str.isupper, w)),
                sum(c in "#*$%&|<>{}=~^" for c in w),
                len(w) > 2 and not w[-1].isalnum() and not w[-2].isalnum(),
                len(w),
            )
            for w in words
        ]
        self.marks = np.concatenate([self.marks, np.array(rows, np.int64).reshape(-1, 6)])


def votes(marks: np.ndarray, words: np.ndarray) -> list[int]:
    """The votes of the ``LABELLERS`` on a text, from the marks and the numbers of its words."""
    n = len(words)
    if not n:
        return [0] + [-1] * (len(LABELLERS) - 1)
    _, letters, capitals, symbols, endings, characters = marks.sum(axis=0)

    def vote(value: float, good: float, bad: float) -> int:
        return 1 if value <= good else 0 if value >= bad else -1

    times = np.bincount(np.unique(words, return_inverse=True)[1])
    return [
        vote(-n, -30, -5),
        vote(capitals / max(letters, 1), 0.15, 0.5),
        vote(symbols / n, 0.01, 0.15),
        vote(endings / n, 0.02, 0.2),
        vote(times.max() / n, 0.12, 0.3) if n >= 20 else -1,
        vote((words[1:] == words[:-1]).mean(), 0.02, 0.2) if n >= 20 else -1,
        vote(abs(np.log(characters / n / 5)), 0.5, 1.0),
    ]


def hashed_shares(marks: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Shares of the words by hashed shape; bucket 0 has the share of words that repeat the one before."""
    shares = np.bincount(marks[:, 0], minlength=BUCKETS) / max(1, len(words))
    shares[0] = (words[1:] == words[:-1]).sum() / max(1, len(words))
    return shares


def by_text(fields: StructType, values: Callable[[np.ndarray, np.ndarray], tuple]) -> Callable[[], Callable[[list], dict]]:
    """A measure for `measured` that calls ``values`` with the marks and numbers of each text's words."""

    def start() -> Callable[[list], dict]:
        shaped = ShapedWords()

        def measure(texts: list[str | None]) -> dict:
            words = [(t or "").split() for t in texts]
            found = shaped.look_up(list(chain.from_iterable(words)))
            parts = np.split(found, np.cumsum([len(w) for w in words])[:-1]) if words else []
            return dict(zip(fields.names, zip(*(values(shaped.marks[p], p) for p in parts)), strict=True))

        return measure

    return start


def reconcile(patterns: np.ndarray, times: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that texts with each pattern of votes are good, by expectation-maximisation.

    Every labeller has its own chances of each vote on good and on bad texts,
    estimated from all texts with their number of ``times``. At the start a
    text counts as bad if any labeller says so.
    """
    good = np.where((patterns == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        chances = []
        for weight in (times * (1 - good), times * good):
            by_vote = np.stack([(weight[:, None] * (patterns == v)).sum(axis=0) for v in (-1, 0, 1)]) + 0.5
            by_vote /= by_vote.sum(axis=0)
            chances.append(np.log(by_vote[patterns + 1, np.arange(patterns.shape[1])]).sum(axis=1) + np.log(weight.sum() + 1))
        new = 1 / (1 + np.exp(np.clip(chances[0] - chances[1], -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return good


def classified(docs: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """(doc_id, label, score, kept) for each row of ``docs`` (doc_id, text).

    ``label`` is what the labellers' votes say of the text, reconciled over
    all texts; ``score`` is the linear scorer's chance that it is good, and
    kept whether that is half or more. The scorer learns from at most
    ``most_rows`` texts, chosen by a hash of their id. Null texts count as
    empty. If all texts get the same label, the score is the label.
    """
    vote_type = StructType([StructField(name, IntegerType()) for name in LABELLERS])
    voted = stored(measured(docs.select("doc_id", "text"), "text", "votes", vote_type, by_text(vote_type, votes)).select("doc_id", "votes"), "quality-votes")
    patterns = voted.groupBy("votes").count().select("votes.*", "count").toPandas()  # 3 to the number of labellers at most
    good = reconcile(patterns[list(LABELLERS)].to_numpy(), patterns["count"].to_numpy())
    labels = docs.sparkSession.createDataFrame(pd.DataFrame(patterns[list(LABELLERS)]).assign(label=good), StructType([*vote_type.fields, StructField("label", DoubleType())]))
    labelled = stored(voted.select("doc_id", "votes.*").join(F.broadcast(labels), list(LABELLERS)).select("doc_id", "label"), "quality-labels")
    chosen = stored(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows), "quality-sample")

    share_type = StructType([StructField("shares", ArrayType(DoubleType()))])
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
    rows = stored(measured(texts, "text", "m", share_type, by_text(share_type, lambda m, w: (hashed_shares(m, w).tolist(),))).select("label", "m.shares"), "quality-shares")
    # A soft label is two weighted rows, one of either class.
    rows = rows.withColumn("features", array_to_vector("shares")).withColumn("class", F.explode(F.array(F.lit(1.0), F.lit(0.0))))
    weight = F.when(F.col("class") == 1, F.col("label")).otherwise(1 - F.col("label"))
    weighted = rows.select("features", weight.alias("weight"), F.col("class").alias("label")).where("weight > 1e-6").coalesce(8)
    if weighted.select("label").distinct().count() < 2:
        return labelled.select("doc_id", "label", F.col("label").alias("score"), (F.col("label") >= 0.5).alias("kept"))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(weighted)
    weights, intercept = fitted.coefficients.toArray(), fitted.intercept

    def score(marks: np.ndarray, words: np.ndarray) -> tuple[float]:
        return (float(1 / (1 + np.exp(-np.clip(hashed_shares(marks, words) @ weights + intercept, -500, 500)))),)

    score_type = StructType([StructField("score", DoubleType())])
    scores = measured(docs.select("doc_id", "text"), "text", "m", score_type, by_text(score_type, score)).select("doc_id", "m.score")
    return scores.join(labelled.dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "label", "score", (F.col("score") >= 0.5).alias("kept"))
