"""Turning raw documents into packed training sequences, one stage after another.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the side
tables (``labels``), and returns a table. All but the last return the columns
of ``documents``. ``run`` writes each stage's result to the shared folder in
``spark.checkpoint.dir`` before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlake.llm.line_dedup import drop_common_lines
from campaignlake.llm.mixing import mix_domains
from campaignlake.llm.near_dedup import keep_one_of_each
from campaignlake.llm.packing import pack_documents
from campaignlake.llm.quality import text_verdict
from campaignlake.llm.queries import DOMAIN_WEIGHTS, labelled_domains, table, tokenizer_file
from campaignlake.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the counting rules and resemble trusted ones."""
    return docs.where(text_verdict(docs, table(spark, sf_dir, "labels"))["kept"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents have."""
    return drop_common_lines(docs).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mixing rates keep. None is repeated, so that ids stay unique."""
    mixed = mix_domains(docs, labelled_domains(spark, sf_dir), DOMAIN_WEIGHTS, tokenizer_file(), repeat=False)
    return mixed.where("copies > 0").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
