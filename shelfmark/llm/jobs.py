"""Training-data jobs over the tables of a folder; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (collocations, credentials, decontamination, licenses, main_text, maxscore, packing,
                           perplexity, personal_data, repeats, similarity, suffixes)

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places of each kind."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    named = lambda kind: F.transform(kind, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    base = F.concat(*(named(kind) for kind in personal_data.KINDS))
    return found.select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.concat(base, named(personal_data.FOUND_KIND))).alias("spans"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and places of each kind."""
    found = credentials.secret_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != credentials.RANDOM_KIND)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in credentials.BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece's ids."""
    return packing.packed(_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents."""
    return licenses.license_statements(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = maxscore.whole_numbers(_table(spark, folder, "embeddings"))
    return maxscore.nearest(vectors, "vec_id % 20 = 0", k=20)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages with others, and where."""
    return repeats.repeated_passages(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents to which each document belongs."""
    return similarity.similar_groups(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    marked = decontamination.benchmark_hits(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    length = F.aggregate("hit_runs", F.struct(F.lit(0).cast("bigint").alias("n"),
                                              F.lit(-1).cast("bigint").alias("sign")),
                         lambda done, at: F.struct((done["n"] + done["sign"] * at).alias("n"),
                                                   (-done["sign"]).alias("sign")),
                         lambda done: done["n"])
    return marked.select(
        "doc_id", "n_words", length.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_runs") > 0).alias("contaminated"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity, its language's limit, and whether it is kept."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return perplexity.judged(documents, _table(spark, folder, "labels")).select(
        "doc_id", "lang", "perplexity", "perplexity_limit", "keep")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.main_text(_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", F.col("main_text").alias("text"),
        F.length("main_text").cast("bigint").alias("n_chars"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language, with the counts behind their scores."""
    return collocations.collocations(_table(spark, folder, "documents")).select(
        "lang", "rank", "phrase", F.col("n").alias("a"), F.col("n_first").alias("l"),
        F.col("n_rest").alias("r"), F.col("n_words").alias("n"), "score")


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without text of 200 bytes or more that stands elsewhere too."""
    found = suffixes.without_shared(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("shared", F.lit(0).cast("bigint"), lambda n, part: n + part["end"] - part["start"])
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("shared").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
