"""From raw documents to token ids for training, stage by stage.

Each stage gets all documents that the one before it kept.  Its result is
written as a table before the next one starts, so a failure costs one stage
and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysnap.llm import queries
from citysnap.llm.columns import set_aside
from citysnap.llm.labelled import labelled_texts
from citysnap.llm.mixing import mixed
from citysnap.llm.near_dedup import drop_near_duplicates
from citysnap.llm.quality import fit_quality, quality_column
from citysnap.llm.sentencepiece_codec import Vocabulary, default_model, encoded
from citysnap.llm.storage import stored
from citysnap.llm.substring_dedup import ADDED, remove_repeated_passages


#: Text that passes to a Python worker at once; executors hold several such batches outside the heap.
BATCH_BYTES = 4 << 20


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from the labels beside them.

    As the first stage it also sets the session's batch size for all stages.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    labels = queries.read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(labelled_texts(docs, labels, queries.QUALITY_SAMPLE))
    return docs.where(quality_column(spark, model, F.col("text")) >= queries.GOOD_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that stand in an earlier document; other texts stay as they are."""
    docs, own = set_aside(docs, ADDED)
    changed = F.col("n_removed") > 0
    own["text"] = F.when(changed, F.col("kept_text")).otherwise(F.col("text")).alias("text")
    if "n_chars" in own:
        own["n_chars"] = F.when(changed, F.char_length("kept_text")).otherwise(F.col("n_chars")).alias("n_chars")
    return remove_repeated_passages(docs).select(*own.values())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in the order of its shards."""
    return mixed(docs, queries.source_weights)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix, with the text checked against their decoding."""
    return encoded(docs, Vocabulary(default_model()))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
