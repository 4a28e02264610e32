"""Training corpus from raw documents, in stages.

Each stage takes all documents that the one before it kept and returns
documents with the same columns.  ``run`` applies them in order to the table
``documents`` of a data folder and stores every stage's result, so that a
stage starts from files rather than from the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import with_leaks
from reelhouse.llm.language import UNDETERMINED, fit_languages, least_scores, with_language
from reelhouse.llm.near_duplicates import drop_near_duplicates
from reelhouse.llm.secret_scan import mask_secrets
from reelhouse.llm.source_mix import mix_sources
from reelhouse.session import cut_lineage, read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``docs`` has labels for, with ``lang`` set to the one found.

    Texts that are like none of them go, as do those without text or letters.
    Without any label all texts with letters stay as they are.
    """
    model = fit_languages(docs)
    found = with_language(docs, model, lang_name="_lang", score_name="_score")
    if not model.languages:
        return found.where(F.col("text").rlike(r"\p{L}")).select(*docs.columns)
    least = F.lit(0.0)
    for lang, score in least_scores(docs, model).items():
        least = F.when(F.col("_lang") == lang, score).otherwise(least)
    return (found.where((F.col("_lang") != UNDETERMINED) & (F.col("_score") >= least))
            .withColumn("lang", F.col("_lang")).select(*docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles; documents without words stay."""
    return drop_near_duplicates(docs, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``; null texts stay."""
    return with_leaks(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def mask_secret_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought up to date."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents of each source as often as its weight asks for."""
    return mix_sources(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secret_strings),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from all documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
