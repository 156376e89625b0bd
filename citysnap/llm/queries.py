"""Corpus jobs over the tables of one folder; each applies its operator to the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysnap.llm.collocations import collocations
from citysnap.llm.fingerprints import edited_fingerprints
from citysnap.llm.labelled import in_fold, labelled_texts
from citysnap.llm.language_id import LanguageModel, language_column
from citysnap.llm.license_scan import scan_licenses
from citysnap.llm.mixing import planned
from citysnap.llm.near_dedup import near_duplicates
from citysnap.llm.prefix_trie import conversations, prefix_trie, with_borrowed_openings
from citysnap.llm.quality import fit_quality, quality_column
from citysnap.llm.sentencepiece_codec import Vocabulary, default_model, encoded
from citysnap.llm.substring_dedup import remove_repeated_passages
from citysnap.llm.toxicity import ToxicityModel, toxicity_column
from citysnap.llm.vector_dedup import linked_vectors
from citysnap.llm.warc import read_archives, write_archives

#: Labelled documents that each classifier learns from, at most.
TOXICITY_SAMPLE, LANGUAGE_SAMPLE, QUALITY_SAMPLE = 12_000, 6_000, 4_000
#: Scores from which a document counts as label 1.
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that stand in an earlier passage of 20 words, removed; the kept text as a digest."""
    cut = remove_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents of every document, named by its smallest id."""
    return near_duplicates(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labelled ones."""
    docs, held_out = read(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = ToxicityModel(labelled_texts(docs, labels, TOXICITY_SAMPLE))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_column(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs, held_out = read(spark, folder, "documents"), in_fold("doc_id", 4, 2)
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    model = LanguageModel(labelled_texts(docs, labels, LANGUAGE_SAMPLE))
    return docs.select("doc_id", held_out.alias("held_out"), language_column(spark, model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to that of an edited copy and of the next document."""
    found = edited_fingerprints(read(spark, folder, "documents"))
    edited = F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from four fifths of the labelled ones."""
    docs, held_out = read(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(labelled_texts(docs, labels, QUALITY_SAMPLE))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_column(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a record of a web archive, as read back from the archives."""
    pages = read_archives(write_archives(spark, read(spark, folder, "pages")))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2 and 1 in turn."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% of all takes from each document."""
    docs = planned(read(spark, folder, "documents"), source_weights)
    return docs.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more, and what they connect."""
    found = linked_vectors(read(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether decoding them restores it."""
    return encoded(read(spark, folder, "documents"), Vocabulary(default_model()))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence phrases and notices stand in each document, and where the first and last phrase starts."""
    found = scan_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word", F.col("exact_labels").alias("base_labels"), "labels", "score"
    )


def firm_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words stand together most firmly."""
    return collocations(read(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """What conversations share from their first turn on, after many borrowed the opening of another."""
    convs = conversations(read(spark, folder, "conversations"))
    return prefix_trie(with_borrowed_openings(convs))
