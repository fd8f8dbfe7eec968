"""Removing lines that many documents share: menus, notices, headers and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.storage import stored

#: ASCII white space, which doesn't count at either end of a line.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_lines(text: str | Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal: their characters without outer white space and case of A to Z.

    ``lower`` is the quicker way where a line is all ASCII.
    """
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _hashed(key: str) -> list[Column]:
    """128 bits of a line's key, from two independent hashes."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]


def _identity(text: Column) -> list[Column]:
    """What stands for a text in joins; equal texts lose the same lines."""
    return [F.xxhash64(text).alias("t1"), F.xxhash64(F.lit("text"), text).alias("t2")]


def _without(lines: Column, places: Column) -> Column:
    """The text of ``lines`` without those at the ascending ``places``: the stretches between them, joined."""

    def stretches(part: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), part["places"], F.array(F.size(part["lines"])))
        pairs = F.arrays_zip(F.slice(ends, 1, F.size(ends) - 1).alias("a"), F.slice(ends, 2, F.size(ends) - 1).alias("b"))
        kept = F.transform(pairs, lambda p: F.slice(part["lines"], p["a"] + 2, p["b"] - p["a"] - 1))
        return F.array_join(F.flatten(kept), "\n")

    # The array of one element has the text split once, not once a stretch.
    return F.transform(F.array(F.struct(lines.alias("lines"), places.alias("places"))), stretches)[0]


def drop_common_lines(docs: DataFrame, documents: int = 10, least_length: int = 1) -> DataFrame:
    """``docs`` without the lines whose key stands in at least ``documents`` rows.

    Keys shorter than ``least_length`` characters are always kept. The lines
    that stay keep their order and spelling. Returns two structs: ``doc``, the
    row with its new ``text``, and ``lines`` with ``n_lines`` (before
    dropping) and ``n_dropped``. Each row is a document, so repeated rows
    count each. A null text is one empty line and stays null; null ids and
    further columns stay as they are.

    To count lines, only 128-bit hashes are shuffled, summed beforehand.
    Common lines are then found by their place, and each text is cut once.
    """
    keys = F.array_distinct(F.transform(text_lines("text"), line_key))
    common = stored(
        docs.select(F.explode(keys).alias("key"))
        .where(F.char_length("key") >= least_length)
        .groupBy(*_hashed("key")).agg(F.count("*").alias("n"))
        .where(F.col("n") >= documents).select("h1", "h2"),
        "common_lines",
    )
    found = stored(
        docs.select(*_identity(F.col("text")), F.posexplode(text_lines("text")).alias("place", "line"))
        .select("t1", "t2", "place", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= least_length)
        .select("t1", "t2", "place", *_hashed("key"))
        .join(common, ["h1", "h2"], "left_semi")
        .groupBy("t1", "t2").agg(F.sort_array(F.collect_set("place")).alias("places")),
        "lines_to_drop",
    )
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *_identity(F.col("text")))
    lines = text_lines("doc.text")
    kept = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(_without(lines, F.col("places")))
    dropped = F.coalesce(F.size("places"), F.lit(0))
    return whole.join(found, ["t1", "t2"], "left").select(
        F.col("doc").withField("text", kept).alias("doc"),
        F.struct(F.size(lines).cast("long").alias("n_lines"), F.greatest(dropped, F.lit(0)).cast("long").alias("n_dropped")).alias("lines"),
    )
