"""Corpus jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.centroids import cluster_vectors
from reelhouse.llm.decontamination import with_leaks
from reelhouse.llm.html_text import with_main_text
from reelhouse.llm.language import fit_languages, with_language
from reelhouse.llm.near_duplicates import near_duplicates
from reelhouse.llm.quality import fit_quality, with_quality
from reelhouse.llm.secret_scan import KINDS, span_names, with_secrets
from reelhouse.llm.source_divergence import source_divergence
from reelhouse.llm.source_mix import with_copies
from reelhouse.llm.token_counts import count_tokens
from reelhouse.llm.toxicity import fit_toxicity, with_toxicity
from reelhouse.llm.url_filter import judge_urls
from reelhouse.llm.vector_duplicates import near_vectors
from reelhouse.session import read_table

#: texts with more tokens don't fit the context window
TOKEN_LIMIT = 1024
#: a document counts as good from this score on
GOOD = 0.3
#: a document counts as toxic from this score on
TOXIC = 0.7
#: which sites may be crawled: host (with its subdomains), beginning of the path, verdict
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _fold(folds: int) -> Column:
    """Fold of a document, from its id; null ids are in none."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9 or more, with their groups."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item; clean documents have none."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names, unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with the size and target of its source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return with_copies(docs, keep=("doc_id",)).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs.join(labels, "doc_id").where(_fold(5) != 0))
    return with_quality(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(_fold(4) != 2))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its site."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by five-word shingles at a Jaccard similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those with a known form, and all spans."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(span_names(known), 256).alias("base_sha256"), span_names(F.col("secrets")).alias("spans"))


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms each stands out by."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings by k-means."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(_fold(3) != 1))
    return with_toxicity(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
