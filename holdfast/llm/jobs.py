"""The operators applied to the stored tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    byte_bpe,
    collocations,
    decontamination,
    mixing,
    passage_dedup,
    personal_data,
    secret_scan,
    simhash,
    toxicity,
    url_rules,
    vectors,
    web_archive,
)
from holdfast.llm.scratch import Scratch
from holdfast.sources.tables import load

#: Rules for page URLs: action, host, start of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Texts whose known secrets teach what random strings look like.
SECRET_SAMPLE_ROWS = 20_000


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the 50-byte passages of earlier ones."""
    return passage_dedup.remove_repeats(load(spark, tables_dir, "documents"), 50, with_text=False)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(load(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ by 4 bits or fewer."""
    return simhash.near_duplicates(load(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages as their web archive gives them back."""
    path = Scratch(spark, "archive").path()
    web_archive.write_archive(load(spark, tables_dir, "pages"), path)
    return web_archive.read_archive(spark, path).drop("payload")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_duplicates(load(spark, tables_dir, "embeddings"), 0.95)


def _secret_table(docs: DataFrame) -> list[float]:
    return secret_scan.train(secret_scan.labelled_strings(docs, SECRET_SAMPLE_ROWS))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, keys and random strings."""
    docs = load(spark, tables_dir, "documents")
    return secret_scan.find_secrets(docs, _secret_table(docs))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train(toxicity.training_rows(docs, labels, held_out=held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; labels of held-out documents are not used."""
    docs = load(spark, tables_dir, "documents")
    scores = toxicity.score_toxicity(docs, _toxicity_model(docs, load(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule each page's URL falls under."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULE_SCHEMA)
    return url_rules.judge(load(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def _codec() -> byte_bpe.Codec:
    return byte_bpe.Codec(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the text they decode to."""
    return byte_bpe.encode_table(load(spark, tables_dir, "documents"), _codec(), with_ids=False)


def leaked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark questions that each document contains."""
    return decontamination.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_sources(load(spark, tables_dir, "documents"), weights=(5, 2, 1), most=3)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(load(spark, tables_dir, "documents"), min_count=10, absorbed_percent=50, best=2000)


# Stages of the corpus pipeline: each takes the documents left by the one before.


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = _toxicity_model(docs, load(spark, tables_dir, "labels"))
    toxic = toxicity.score_toxicity(docs, model).filter("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    others = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    leaks = decontamination.find_leaks(docs, load(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    masked = secret_scan.mask_secrets(docs, _secret_table(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode_table(docs, _codec())
