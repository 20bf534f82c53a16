"""From raw documents to training sequences, a stage at a time.

Quality rules, then toxicity, reject documents; of each group of near
duplicates one stays; the sources are mixed to their target weights; and the
mix is packed into sequences. Each stage works on all that the one before it
kept. The stages return the columns of the documents, but for the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroroll.llm import packing, quality_rules, simhash, source_mix, toxicity
from hydroroll.llm.tables import free_name
from hydroroll.sources.tables import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.3; the labels of ``sf_dir`` teach the score."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    name = free_name(docs, "toxicity")
    return toxicity.scored(docs, model, name).where(F.col(name) < 0.3).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the lowest id of each group of near duplicates."""
    found = simhash.near_duplicates(docs, words_each=3, radius=2)
    kept = docs.join(found.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)
    return kept.dropDuplicates(["doc_id"]) if has_repeats(docs) else kept


def has_repeats(docs: DataFrame) -> bool:
    """Whether two rows share a doc_id."""
    return not docs.groupBy("doc_id").count().where("count > 1").isEmpty()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, each as often as the mix of the sources takes it."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.packed(docs)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("toxicity", drop_toxic),
    ("simhash_near_duplicates", keep_one_of_each),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; what each one returns is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
