"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of corpus tables. Its result is written, and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.exactdedup import drop_copies
from tidelog.llm.language import UNDETERMINED, detect_language, fit_language_filters
from tidelog.llm.mixing import mix, repeat
from tidelog.llm.packing import pack_documents
from tidelog.llm.queries import MIX_WEIGHTS, documents, domain_classifier, tokenizer_file
from tidelog.llm.simhash import near_duplicates, simhashes
from tidelog.llm.stored import stored
from tidelog.operators.smalljoin import broadcast_if_small


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters; ``lang`` becomes the language found.

    A text that is too short or too rare to tell has score 0 and keeps its ``lang``.
    """
    found = detect_language(docs, fit_language_filters(docs)).where(F.col("lang_pred") != UNDETERMINED)
    lang = F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(F.col("lang"))
    return found.withColumn("lang", lang).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal but for white space."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates(docs).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    gone = stored(groups.select(F.col("doc_id").alias("_gone"), F.col("fp").alias("_gone_fp")), "near_copies")
    ids = broadcast_if_small(gone.select("_gone").distinct())
    same_id = F.col("doc_id").eqNullSafe(F.col("_gone"))
    # Other documents may share the id of a copy (or have none); the fingerprint tells them apart.
    met = docs.join(ids, same_id, "left_semi")
    met = met.withColumn("_fp", simhashes(met)).join(
        broadcast_if_small(gone), same_id & (F.col("_fp") == F.col("_gone_fp")), "left_anti"
    )
    return docs.join(ids, same_id, "left_anti").unionByName(met.drop("_fp"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that good and poor texts take their shares of the tokens."""
    return repeat(mix(docs, domain_classifier(spark, sf_dir), MIX_WEIGHTS)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("identify language", identify_language),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix domains", mix_domains),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
