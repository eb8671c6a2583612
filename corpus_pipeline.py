"""A training corpus from raw documents: filter, deduplicate, redact and pack.

Each stage takes the session, the documents its predecessor kept and the folder
of the tables, and returns documents with the same columns; the last one returns
the packed pieces. ``run`` writes each stage's result and reads it again.

Any column may be null: a null text counts as empty, and a null ``doc_id`` is like any
other. Rows without words go with the quality rules; exact and near copies leave one
row, also where rows repeat. Further columns pass through, whatever their names. An
empty table stays empty at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import unused_name
from feedscope.llm import exact_dedup, near_dedup, quality, queries, secret_scan
from feedscope.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, those without words among them. Repeated rows share one verdict."""
    tables = [spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")]
    labeller, verdict = quality.fit_line_labeller(*tables), unused_name("quality", docs)
    return quality.quality(docs, labeller, into=verdict).where(f"{verdict}.kept").select(*docs.columns)


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose verdict is ``kept``; of several equal in ``doc_id`` and text, one."""
    doc, key, rows = (unused_name(c, docs) for c in ("kept_doc", "kept_key", "kept_rows"))
    kept = verdicts.where("kept").groupBy("doc_id", "text_key").agg(F.count("*").alias("n")).toDF(doc, key, rows)
    kept = materialize(kept, "kept")
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept[doc]) & (F.xxhash64(docs["text"]) == kept[key]))
    if kept.where(f"{rows} > 1").isEmpty():
        return found.select(*docs.columns)
    single = found.where(f"{rows} = 1").select(*docs.columns)
    return single.union(found.where(f"{rows} > 1").dropDuplicates([doc, key]).select(*docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the largest ``doc_id`` of each group of equal texts."""
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    older = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(True))
    return _keep(docs, exact_dedup.exact_duplicates(docs.where(older), docs.where(~older)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return _keep(docs, near_dedup.near_duplicates(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each secret in the texts by a mark; ``n_chars`` follows the text."""
    spans = unused_name("secrets", docs)
    found = secret_scan.secrets(docs, into=spans)
    changed = found.withColumn("text", secret_scan.redact(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences; see ``queries.pack_documents`` for the columns."""
    return queries.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
    return docs
