"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroroll.llm import embedding_dedup, lexical_search, packing, quality_model, quality_rules, simhash, source_mix, toxicity, url_filter, warc
from hydroroll.sources.tables import read_table

#: Parts of the web to take or leave: host, path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Words in a host's name that tell a site not worth reading.
BAD_TRADES = ["ads", "adult", "bets", "betting", "casino", "pills", "porn", "spam", "viagra", "xxx"]


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"), cosine=0.98)


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mix.mix(docs, "mix").select("doc_id", "mix.size", "mix.source_size", "mix.target", F.col("mix.words").alias("taken"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, tokeniser fertility and verdict of the quality rules for each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality_rules.judged(docs, "quality").select("doc_id", "quality.*")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words_each=3, radius=2)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The record of each page, read back from the WARC archives written for all pages."""
    records = warc.round_trip(read_table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 4096 tokens."""
    return packing.packed(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a quarter of the ids is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scores = toxicity.scored(docs, model, "score")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality label and score of each document, learned from heuristic labellers."""
    return quality_model.classified(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules or the hosts' names let each page into the corpus."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judged(pages, rules, url_filter.hosts_naming(pages, BAD_TRADES), "judged").select("page_id", "judged.*")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), most=20)
