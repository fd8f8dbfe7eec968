"""The corpus operators applied to whole tables: ``(spark, root) -> DataFrame``.

``root`` holds the tables as ``<root>/<table>.parquet``. Texts, spans and
token ids are reduced to counts and digests, so that a result stays small
and can be compared. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.llm.line_dedup import drop_common_lines
from campaignlake.llm.mixing import mix_domains
from campaignlake.llm.near_dedup import duplicate_classes
from campaignlake.llm.packing import pack_documents
from campaignlake.llm.quality import text_verdict
from campaignlake.llm.repeated_text import drop_repeated_text
from campaignlake.llm.token_counts import count_tokens
from campaignlake.llm.toxicity import fit_toxicity, toxicity
from campaignlake.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls
from campaignlake.llm.vector_search import top_vectors
from campaignlake.llm.warc import read_archive, write_archive
from campaignlake.llm.whitening import fit_whitening, identity_error, whiten
from campaignlake.sources.io import workspace

URL_RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)

#: Weights of the domains that ``labelled_domains`` tells apart. Toxic text isn't wanted at all.
DOMAIN_WEIGHTS = (0.96, 0.02, 0.0)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by the longest URL rule that fits each."""
    return judge_urls(table(spark, root, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def common_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because ten or more documents have them, and what stays."""
    kept = drop_common_lines(table(spark, root, "documents"))
    return kept.select("doc.doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("doc.text", F.lit("")), 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in bytes and tokens."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over every document's text, and whether it is fit for training."""
    docs = table(spark, root, "documents")
    judged = docs.select("doc_id", text_verdict(docs, table(spark, root, "labels")).alias("verdict"))
    return judged.select("doc_id", "verdict.*")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, then tell what the archives hold."""
    pages, folder = table(spark, root, "pages"), workspace(spark, "web_archive")
    records = read_archive(write_archive(pages, folder), folder)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )


def labelled_domains(spark: SparkSession, root: str) -> DataFrame:
    """The domain of each labelled document: 0 good, 1 of low quality, 2 toxic."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    return table(spark, root, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that the corpus is nearly all good text."""
    mixed = mix_domains(table(spark, root, "documents"), labelled_domains(spark, root), DOMAIN_WEIGHTS, tokenizer_file())
    return mixed.select("doc.doc_id", "posterior", "rate", "copies")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate documents that each document is in."""
    return duplicate_classes(table(spark, root, "documents")).select("doc_id", "class_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product."""
    return top_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text of at least 100 bytes, and what stays."""
    kept = drop_repeated_text(table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's share in up to 32 principal components, each scaled to unit variance."""
    rows = table(spark, root, "embeddings")
    fitted = fit_whitening(rows.select("embedding"))
    shares = F.array(*[F.lit(float(v / fitted.variance)) for v in fitted.values]).cast("array<double>")
    found = whiten(rows, fitted).select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(rows.select("embedding"), fitted)).alias("identity_error"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic. The labels of every fifth document are held out, so that the scores can be judged."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    score = toxicity(docs, *fit_toxicity(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
