"""How many tokens each document has."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.llm.pretokens import encoder_of, vocabulary
from campaignlake.llm.storage import releasing


def token_count(spark: SparkSession, text: str | Column, tokenizer: str) -> Column:
    """Tokens of ``text`` by the byte-level BPE file ``tokenizer``, without added special tokens.

    Pre-tokens that are vocabulary entries by themselves count as one token
    at once; only the others are merged. A null or empty text has no tokens,
    and a special string inside a text counts as its one token.
    """
    shared = spark.sparkContext.broadcast(vocabulary(tokenizer))

    @F.pandas_udf("long")
    @releasing
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(shared)
        for texts in batches:
            yield pd.Series([encoder.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Repeated rows and null ids stay as they are; other columns are left out.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")).alias("n_bytes"),
        token_count(docs.sparkSession, "text", tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
