"""The training-data operators over the stored tables, each with production parameters.

Every function takes a session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid.llm import clustering, collocations, exact_duplicates, language, license_notices, mixing, near_duplicates, packing, page_text, search, tokens, toxicity, warc, winnowing
from stormgrid.llm.samples import fold
from stormgrid.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(fold("doc_id", 4) != 2)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scores.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fifth of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    found = language.identify_language(docs.select("doc_id", "text"), language.language_samples(docs.filter(fold("doc_id", 5) != 0)))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85% equal word shingles, and which document of each group stays."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as token pieces packed into training sequences of 4,096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_folder)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces with their checksum and place; the tokenizer's folder defaults to TOKENIZER_DIR."""
    pieces = tokens.tokenize(documents, tokenizer_path(tokenizer_folder), piece_tokens=4096, end_id=1)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096)


# Shares of the token budget by text form; languages and sources share by a power of their size.
FORM_WEIGHTS = {("note",): 0.05, ("article",): 0.6, ("long read",): 0.35}


def mixing_levels() -> dict[str, Column]:
    """Text form, language and source of a document."""
    size = F.coalesce(F.length("text"), F.lit(0))
    form = F.when(size < 500, "note").when(size < 5000, "article").otherwise("long read")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


def mixed_sources(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """A training mix of 80% of all tokens with target weights; small sources may repeat up to four times."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing_levels(), budget_share=0.8, weights=FORM_WEIGHTS, max_epochs=4, tokenizer_file=tokenizer_path(tokenizer_folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product, in whole 64ths."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), search.quantised("embedding", 64).alias("vector"))
    vectors = vectors.filter(F.col("vector").isNotNull())
    return search.top_k(vectors.filter(F.col("id") % 20 == 0), vectors, k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, with equal payloads stored once."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy has its second half replaced by the opening of the next document. A good
    fingerprint still resembles it, and doesn't resemble the next document.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = winnowing.with_next(docs, "text").withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half)
    docs = docs.withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), half)))
    marks = {name: winnowing.fingerprint(F.col(name)) for name in ("text", "edited", "next_text")}
    marked = docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *(c.alias(f"{name}_marks") for name, c in marks.items()))
    return marked.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        winnowing.as_text(F.col("text_marks")).alias("fingerprint"),
        winnowing.as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("text_marks"), F.col("edited_marks")).alias("near_edited"),
        winnowing.likeness(F.col("text_marks"), F.col("next_text_marks")).alias("near_next"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def documents_with_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with their place."""
    return license_notices.find_notices(_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts up to white space, and which one of each group stays."""
    found = exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of 64 components in eight clusters after ten rounds, in whole 1024ths."""
    vectors = _table(spark, folder, "embeddings").filter(F.size("embedding") == 64)
    vectors = vectors.select(F.col("vec_id").alias("id"), search.quantised("embedding", 1024).alias("vector")).filter("vector is not null")
    found = clustering.k_means(vectors, clustering.first_centroids(vectors, k=8, seed=3), rounds=10)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    return collocations.collocations(_table(spark, folder, "documents"), most_words=3, least=10, top=2000)
