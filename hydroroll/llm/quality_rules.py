"""Quality rules: counts of words and lines, and tokeniser fertility by language."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hydroroll.llm.tables import free_name, measured, set_aside
from hydroroll.llm.words import WordTokens, word_bpe
from hydroroll.session import arrow_batches_of
from hydroroll.sources.tables import stored

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The second vocabulary has no byte fallback.
RATES = ("chars_per_token", "byte_share", "second_chars_per_token")
ENTROPIES = ("entropy", "second_entropy")
MEASURES = StructType([*(StructField(c, LongType()) for c in COUNTS), *(StructField(c, DoubleType()) for c in (*RATES, *ENTROPIES))])


def repeated_words(words: list[bytes], span: int = 5) -> int:
    """Number of words in runs of ``span`` words that the text has twice or more, the first one included."""
    runs = list(zip(*(words[i:] for i in range(span)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero([times[r] > 1 for r in runs])
    covered[starts] += 1
    covered[starts + span] -= 1
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of a text; null has no words and no symbols. ASCII white space parts words."""
    data = (text or "").encode()
    words = data.split()
    joined = b"".join(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(words), len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def fertility(ids: np.ndarray, characters: int) -> tuple[float, float]:
    """Characters per token, and token entropy as a share of its maximum."""
    if len(ids) < 2:
        return float(characters), 1.0
    shares = np.bincount(np.unique(ids, return_inverse=True)[1]) / len(ids)
    return characters / len(ids), float(-(shares * np.log(shares)).sum() / np.log(len(ids)))


def measure_texts(vocabulary: str, second: str | None) -> Callable[[], Callable[[list], dict]]:
    def start() -> Callable[[list], dict]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=vocabulary)
        is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        pieces, second_pieces = WordTokens(lambda words: model.encode(words, num_threads=1)), word_bpe(second, special=False)

        def measure(texts: list[str | None]) -> dict:
            counts = [text_counts(t) for t in texts]
            values = dict(zip(COUNTS, zip(*counts), strict=True))
            found = pieces.tokens(texts)
            values["byte_share"] = [float(is_byte[ids].mean()) if len(ids) > 1 else 0.0 for ids in found]
            for prefix, tokens in ("", found), ("second_", second_pieces.tokens(texts)):
                rates = [fertility(ids, c[1]) for ids, c in zip(tokens, counts, strict=True)]
                values |= dict(zip((f"{prefix}chars_per_token", f"{prefix}entropy"), zip(*rates), strict=True))
            return values

        return measure

    return start


def log_tokens(name: str) -> Column:
    """Binary logarithm of the number of tokens, 1 at least."""
    return F.log2(F.greatest(F.try_divide(f"{name}.word_chars", f"{name}.chars_per_token"), F.lit(2.0)))


def with_bands(rows: DataFrame, name: str, group: str, half_at: int = 100) -> DataFrame:
    """``rows`` with the quartiles of each rate among the texts of their ``group`` that pass the base rules.

    Entropy falls with length. So each one is compared as ``even_<name>``, from
    which the group's trend over log length is taken out, and with texts of
    like length (within a factor of two). Their quartiles count for half where
    there are ``half_at`` such texts and for more with more; those of all
    lengths make up the rest.
    """
    slopes = [F.regr_slope(f"{name}.{e}", log_tokens(name)).alias(f"trend_{e}") for e in ENTROPIES]
    trends = rows.where(~base_failed(name)).groupBy(F.col(group).alias("trend_of")).agg(*slopes, F.avg(log_tokens(name)).alias("trend_middle"))
    trends = stored(trends, "quality-trends")
    even = {f"even_{e}": F.col(f"{name}.{e}") - F.coalesce(F.col(f"trend_{e}") * (log_tokens(name) - F.col("trend_middle")), F.lit(0.0)) for e in ENTROPIES}
    rows = rows.join(trends, F.col(group).eqNullSafe(F.col("trend_of")), "left").withColumns(even | {"size_class": F.floor(log_tokens(name))})

    def quartiles(rate: str | Column) -> Column:
        return F.percentile_approx(rate, [0.25, 0.5, 0.75], 1000)

    passed = rows.where(~base_failed(name))
    all_sizes = passed.groupBy(F.col(group).alias("band_of")).agg(*(quartiles(f"{name}.{r}").alias(f"band_{r}") for r in RATES), *(quartiles(f"even_{e}").alias(f"all_sizes_{e}") for e in ENTROPIES))
    like_size = passed.groupBy(F.col(group).alias("size_band_of"), F.col("size_class").alias("band_size")).agg(F.count("*").alias("n_like"), *(quartiles(f"even_{e}").alias(f"like_size_{e}") for e in ENTROPIES))
    all_sizes, like_size = stored(all_sizes, "quality-bands"), stored(like_size, "quality-size-bands")
    rows = rows.join(all_sizes, F.col(group).eqNullSafe(F.col("band_of")), "left")
    rows = rows.join(like_size, F.col(group).eqNullSafe(F.col("size_band_of")) & (F.col("size_class") == F.col("band_size")), "left")
    own = F.col("n_like") / (F.col("n_like") + half_at)
    blended = {e: F.zip_with(f"like_size_{e}", f"all_sizes_{e}", lambda like, every: every + (like - every) * own) for e in ENTROPIES}
    return rows.withColumns({f"band_even_{e}": F.coalesce(band, f"all_sizes_{e}") for e, band in blended.items()})


def off_band(name: str, rate: str, spread: float, value: Column | None = None) -> tuple[Column, Column]:
    """Whether a rate (or ``value``) lies below and above its band.

    The band reaches ``spread`` times the distance between the quartiles
    beyond them, and further for short texts, whose rates vary more. A
    twentieth of the median is allowed at least, so that uniform languages
    reject nothing by chance.
    """
    q1, middle, q3 = (F.col(f"band_{rate}")[i] for i in range(3))
    width = F.greatest(spread * (q3 - q1), middle / 20) * F.sqrt(1 + 200 / F.greatest(F.col(f"{name}.n_words"), F.lit(1)))
    value = F.col(f"{name}.{rate}") if value is None else value
    return value < q1 - width, value > q3 + width


def base_failed(name: str) -> Column:
    words = F.col(f"{name}.n_words")
    return (words < 10) | (100 * F.col(f"{name}.n_repeat_words") > 20 * words)


def judged(docs: DataFrame, name: str, vocabulary: str | None = None, spread: float = 2.0, second: str | None = None) -> DataFrame:
    """``docs`` (text, lang, ...) with a struct column ``name``: the measures, base_failed and kept.

    A text fails the base rules if it has under 10 words, or if over a fifth
    of its words stand in repeated runs of five. Of the others those are kept
    whose tokens lie within the bands of their language: as many characters
    per token as usual, no more byte-fallback tokens, and tokens about as
    varied as in texts of like length. The bands come from all texts that pass
    the base rules; a null language is one of its own.
    ``vocabulary`` is a sentencepiece model with byte fallback, ``second`` a
    ``tokenizers`` file; a text must lie within the bands of both.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs, with_own_names = set_aside(docs, "text", "lang")
    with arrow_batches_of(docs.sparkSession, "8m"):
        rows = stored(measured(docs, "text", name, MEASURES, measure_texts(vocabulary, second)), "quality-measures")
    unusual = F.col(f"{name}.byte_share") > F.col("band_byte_share")[2] + 0.05
    for rate, entropy in ("chars_per_token", "entropy"), ("second_chars_per_token", "second_entropy"):
        too_few, too_many = off_band(name, rate, spread)
        unusual = unusual | too_few | too_many | off_band(name, f"even_{entropy}", spread, F.col(f"even_{entropy}"))[0]
    verdict = F.struct(f"{name}.*", base_failed(name).alias("base_failed"), (~base_failed(name) & ~F.coalesce(unusual, F.lit(False))).alias("kept"))
    return with_own_names(with_bands(rows, name, "lang").withColumn(name, verdict).select(*rows.columns))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep."""
    name = free_name(docs, "quality")
    return judged(docs, name, **options).where(f"{name}.kept").select(*docs.columns)
