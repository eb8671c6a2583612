"""Corpus jobs over a folder of tables: each reads whole tables and returns the full result of one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.joins import broadcast_if_small
from feedscope.llm import exact_dedup, fill_middle, fingerprints, licenses, near_dedup, packing, personal_data, quality, secret_scan, sentencepiece_lattice, tokens, toxicity, vector_codes
from feedscope.session import materialize

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
BASE_SECRETS = ("assign", "access", "hex")


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenizes, cuts and packs documents: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = tokens.token_pieces(documents.select("doc_id", "text"), tokenizer, size, end_id)
    pieces = materialize(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    placed = packing.pack(pieces.select(F.col("number").alias("piece"), "length"), size)
    return pieces.join(placed.withColumnRenamed("piece", "number"), "number").drop("number")


def best_fit_packing(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents into sequences of at most 1,024 tokens; one row per piece with its place."""
    return pack_documents(_table(spark, sf_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups equal texts: the older half of the documents is indexed, the newer half is looked up in it."""
    documents = _table(spark, sf_dir, "documents")
    middle = F.lit(documents.agg(((F.min("doc_id") + F.max("doc_id")) / 2).cast("long")).first()[0])
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    return exact_dedup.exact_duplicates(documents.where(older), documents.where(~older)).drop("text_key")


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Encodes all documents and decodes the ids: ``doc_id, ids, n_tokens, restored`` (the decoded text is the document's)."""
    model = model or tokenizer_file("piece_bpe_32k.model")
    encoded = sentencepiece_lattice.encode(_table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    decoded = sentencepiece_lattice.decode(encoded, model)
    original = F.replace(F.coalesce("text", F.lit("")), F.lit(sentencepiece_lattice.MARK), F.lit(" "))
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (F.col("decoded") == original).alias("restored"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents; ``base_sha256`` covers the plain identifiers, ``spans`` all."""
    found = personal_data.personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"), into="found")
    named = lambda kind: F.transform(F.col("found")[kind], lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["plain"].alias("plain")))
    spans = found.select("doc_id", F.concat(*map(named, personal_data.KINDS)).alias("all"))
    spans = spans.withColumn("base", F.filter("all", lambda s: s["plain"]))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("all")).alias("spans"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores all documents by models of the labelled ones outside the held-out fifth (CRC-32 of ``doc_id`` modulo 5 is 0)."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, _table(spark, sf_dir, "labels").where(~held_out))
    scored = toxicity.toxicity(documents, model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in all documents; ``base_sha256`` covers assignments, access keys and hex strings, ``spans`` all."""
    found = secret_scan.secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"), into="all")
    rank = {r.kind: k for k, r in enumerate(secret_scan.RULES)}
    order = lambda s: F.struct(s["start"].alias("start"), F.element_at(F.create_map(*(F.lit(x) for kv in rank.items() for x in kv)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    found = found.select("doc_id", F.array_sort(F.transform("all", order)).alias("all"))
    found = found.withColumn("base", F.filter("all", lambda s: s["kind"].isin(*BASE_SECRETS)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_SECRETS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("all")).alias("spans"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of all documents: ``doc_id, licenses``, an array with the place of each notice."""
    return licenses.licenses(_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and verdicts of all documents, by a line labeller fitted to the labelled ones."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labeller = quality.fit_line_labeller(documents, _table(spark, sf_dir, "labels"))
    return quality.quality(documents, labeller).select("doc_id", "quality.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of each document: ``doc_id, class_id, class_size, kept``."""
    return near_dedup.near_duplicates(_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text_key")


def fingerprint_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they are to those of an edited copy and of the next document."""
    return fingerprints.edit_sensitivity(_table(spark, sf_dir, "documents"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all valid embeddings with their squared errors, also summed over equal labels, and a digest of the codebooks."""
    coded, codebooks = vector_codes.vector_codes(_table(spark, sf_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = materialize(coded, "codes")
    totals = broadcast_if_small(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(totals, coded["label"].eqNullSafe(totals["of"])).select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def fill_in_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, with digests of the output and of the text restored from it."""
    made = fill_middle.fill_in_middle(_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    digest = lambda text: F.sha2(text, 256)
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(fill_middle.restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
