"""Ready-made queries over a folder of corpus tables (``documents``, ``labels``).

Each takes the session and the folder and returns one operator's result for
the whole table, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.bytebpe import decode, encode_documents
from tidelog.llm.exactdedup import mark_copies, without_space
from tidelog.llm.fingerprint import as_text, fingerprints, half_replaced, likeness, signed, with_next
from tidelog.llm.language import detect_language, fit_language_filters
from tidelog.llm.mixing import DomainClassifier, fit_domains, mix
from tidelog.llm.negatives import mine_negatives
from tidelog.llm.packing import pack_documents
from tidelog.llm.passages import remove_repeats
from tidelog.llm.repetition import repetition
from tidelog.llm.sharding import number_slots, shard_by_bytes
from tidelog.llm.simhash import near_duplicates
from tidelog.llm.tokencount import count_tokens, sentencepiece_vocabulary
from tidelog.llm.webarchive import as_warc, http_field, read_arc, read_warc, write_warc
from tidelog.plans.state import new_run_dir

SHARDS = 40
# Shares of the mix by domain.
MIX_WEIGHTS = {"good": 0.85, "poor": 0.1, "toxic": 0.05}


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in shards of near-equal bytes, equal texts together."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = documents(spark, sf_dir).withColumn("text_crc32", crc)
    sharded = shard_by_bytes(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard"
    )
    slots = number_slots(sharded, ["doc_id", "text_crc32", "size"])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def label_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each labelled document's domain: toxic, good or poor."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def domain_classifier(spark: SparkSession, sf_dir: str) -> DomainClassifier:
    return fit_domains(documents(spark, sf_dir), label_domains(spark, sf_dir))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document appears in a mix of mostly good text."""
    classifier = domain_classifier(spark, sf_dir)
    mixed = mix(documents(spark, sf_dir).select("doc_id", "text"), classifier, MIX_WEIGHTS)
    shares = [F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(classifier.domains)]
    return mixed.select("doc_id", "tokens", *shares, "rate", "copies")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens."""
    packed = pack_documents(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram token counts of every document."""
    return count_tokens(documents(spark, sf_dir), sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    filters = fit_language_filters(docs.where(~held_out))
    found = detect_language(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints before and after half of each text is replaced, and how alike they are."""
    docs = with_next(documents(spark, sf_dir)).withColumn("edited", half_replaced(F.col("text"), F.col("next_text")))
    docs = fingerprints(docs, "edited", "edited_fingerprint")
    vectors = {"own": "fingerprint", "after_edit": "edited_fingerprint", "following": "next_fingerprint"}
    docs = docs.withColumns({k: signed(F.col(v)) for k, v in vectors.items()})
    return docs.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *[as_text(F.col(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")],
        likeness(F.col("own"), F.col("after_edit")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def converted_archives(spark: SparkSession, path: str) -> DataFrame:
    """Convert the ARC files of ``path``, whose pages carry an ``X-Page-Id``, and read the result back."""
    warc_path = new_run_dir(spark, "webarchive")
    write_warc(as_warc(read_arc(spark, path), rank=http_field("X-Page-Id").cast("long")), warc_path)
    records = read_warc(spark, warc_path).select(
        http_field("X-Page-Id").cast("long").alias("page_id"),
        "record_type", "record_id", "payload_digest",
        F.octet_length("payload").cast("long").alias("bytes"),
        F.col("refers_to").alias("original_id"),
    )
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("original_id"), F.col("page_id").alias("refers_to"), F.col("bytes").alias("full_bytes")
    )
    return records.join(originals, "original_id", "left").select(
        "page_id", F.coalesce("full_bytes", "bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    docs = documents(spark, sf_dir).withColumn("text_sha256", F.sha2(without_space(F.col("text")), 256))
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates(documents(spark, sf_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more found elsewhere."""
    found = remove_repeats(documents(spark, sf_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level token ids of every document, and the text that they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(documents(spark, sf_dir).select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Negatives for every hundredth vector and its positives."""
    mined = mine_negatives(vectors, F.col("vec_id") % 100 == 0)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The loops of every text, the one with the most periods, and what is left without them."""
    found = docs.select("doc_id", repetition(F.col("text")).alias("found")).select("doc_id", "found.*")
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    runs = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    run = F.get("runs", F.col("longest"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[run[c].alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * runs[longest].length div runs[longest].period").alias("exponent_milli"),
        F.sha2(runs, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
