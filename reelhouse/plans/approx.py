"""Approximate and learned answers: sketches, similarity search and text classifiers."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import split_tokens
from reelhouse.operators import naive_bayes, similarity
from reelhouse.operators.graph import components_and_rounds, connected_components, distances_from
from reelhouse.plans.business import linked, movie_minutes
from reelhouse.operators.modeling import clean_records, fact_rows
from reelhouse.plans.model import build_fact_shows, catalogue_model
from reelhouse.plans.records import raw_records
from reelhouse.session import cut_lineage, read_table

log = logging.getLogger(__name__)

# Source actor of the degrees-of-separation report.
SOURCE_ACTOR = "Karen Karenka"


def _cast_memberships(m: dict[str, DataFrame]) -> DataFrame:
    return m["rt_show_casting"].join(m["casting"], "actor_id").select("actor", "show_id")


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each actor's co-star community, named by its smallest actor name."""
    m = catalogue_model(spark, data_dir)
    return connected_components(_cast_memberships(m), "actor", "show_id",
                                nodes=m["casting"].select("actor"))


def credit_communities(credits: DataFrame) -> DataFrame:
    """Each person's community in a credit archive, named by its smallest person key, and its size.

    People are linked through the titles they share, over chains of any
    length; a credit whose title was lost links nobody.  The number of rounds
    taken to the fixed point is logged.
    """
    found, rounds = components_and_rounds(credits, "person_key", "title_key")
    log.warning("credit communities settled after %d rounds", rounds)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("people"))
    return found.join(sizes, "component").select("person_key", "component", "people")


def costar_components_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of the people in the credit archive."""
    return credit_communities(read_table(spark, data_dir, "credit_archive"))


def costar_distance_from_actor(spark: SparkSession, data_dir: str,
                               source: str = SOURCE_ACTOR) -> DataFrame:
    """Degrees of separation from ``source`` through shared shows."""
    m = catalogue_model(spark, data_dir)
    return distances_from(_cast_memberships(m), "actor", "show_id", source)


def approx_distinct_actors_per_country(spark: SparkSession, data_dir: str,
                                       lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct actors per country from mergeable HLL sketches (~0.8% error)."""
    m = catalogue_model(spark, data_dir)
    pairs = linked(m, "countries").join(m["rt_show_casting"], "show_id")
    return pairs.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", lg_config_k)).alias("actors_estimate"))


def approx_shared_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many actors each two or three production countries have in common.

    Every actor adds one to each set of its countries, so only sets with a
    common actor arise and the numbers are exact.  An actor's sets are bounded
    by the number of countries, not by its shows.
    """
    m = catalogue_model(spark, data_dir)
    places = linked(m, "countries").join(linked(m, "casting"), "show_id").select("actor", "country").distinct()
    held = places.groupBy("actor").agg(F.array_sort(F.collect_list("country")).alias("c")).where(F.size("c") > 1)
    at = F.posexplode("c").alias("i", "country_a")
    pairs = (held.select("c", at).select("c", "country_a", F.posexplode(F.expr("slice(c, i + 2, size(c))")).alias("j", "country_b"), "i"))
    third = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.expr("slice(c, i + j + 3, size(c))")))
    return (pairs.select("country_a", "country_b", third.alias("country_c"))
            .groupBy("country_a", "country_b", "country_c").agg(F.count(F.lit(1)).alias("shared_estimate")))


def approx_duration_quantiles_by_rating(spark: SparkSession, data_dir: str,
                                        accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile film minutes per rating (rank error <= n/accuracy)."""
    films = movie_minutes(catalogue_model(spark, data_dir)).where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return films.groupBy("rating").agg(q.alias("q")).select(
        "rating", F.col("q")[0].cast("int").alias("p50_minutes"),
        F.col("q")[1].cast("int").alias("p90_minutes"))


def approx_heavy_hitter_actors(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Actors holding at least ``support`` of all cast credits, with their counts.

    One aggregation pass with map-side combining gives exact counts, so the
    reported figures carry no error; the threshold needs the total, a scalar.
    """
    bridge = catalogue_model(spark, data_dir)["rt_show_casting"]
    # one pass over the credits; the per-actor counts are kept for the filter
    counts = cut_lineage(bridge.groupBy("actor_id").agg(F.count(F.lit(1)).alias("credits_estimate")))
    total = counts.agg(F.sum("credits_estimate")).first()[0] or 0
    return counts.where(F.col("credits_estimate") >= F.lit(support * total))


def approx_near_duplicate_descriptions(spark: SparkSession, data_dir: str,
                                       threshold: float = 0.8) -> DataFrame:
    """Pairs of shows whose description word sets are nearly the same (MinHash LSH)."""
    shows = build_fact_shows(spark, data_dir).select("show_id", "description")
    pairs = similarity.similar_pairs(shows, "show_id", "description", threshold)
    return pairs.select(F.col("a").alias("show_a"), F.col("b").alias("show_b"),
                        F.col("similarity").alias("similarity_estimate"))


def _training_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose show id number is even train; odd ones are held out."""
    digits = F.regexp_extract("show_id", r"([0-9]+)", 1)
    parity = F.substring(digits, -1, 1).cast("int") % 2
    return df.where(parity == 0), df.where(parity == 1)


def _row_key(rows: DataFrame) -> Column:
    """A key of the whole row: versions of a show with the same words stay apart."""
    return F.sha2(F.to_json(F.struct(*rows.columns)), 256).alias("row_key")


def _fit_and_predict(labelled: DataFrame, out_col: str) -> DataFrame:
    """Train on even ids, predict odd ids; one output row per held-out ``row_key``."""
    train, test = _training_split(cut_lineage(labelled))
    model = naive_bayes.train(train, "words", "label")
    pred = naive_bayes.predict(model, test, "row_key", "words")
    return (test.join(pred.withColumnRenamed("id", "row_key"), "row_key")
            .select("show_id", "label", F.col("predicted").alias(out_col)))


def genre_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes prediction of a show's first listed genre from its description words."""
    kept = clean_records(raw_records(spark, data_dir))
    first_genre = F.element_at(split_tokens("listed_in"), 1)
    facts = fact_rows(kept, {"label": first_genre}).where(F.col("label").isNotNull()).distinct()
    labelled = facts.select(_row_key(facts), "show_id",
                            similarity.word_list(F.col("description")).alias("words"), "label")
    return _fit_and_predict(labelled, "predicted_genre")


def rating_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes prediction of content rating from description words, type and genres.

    Shows with an even id number train the model; the others are predicted.
    Type and genres enter as extra tokens next to the description words.
    """
    m = catalogue_model(spark, data_dir)
    genres = linked(m, "genres").groupBy("show_id").agg(
        F.collect_set(F.concat(F.lit("genre="), F.col("genres"))).alias("g"))
    shows = m["shows"].join(genres, "show_id", "left")
    feats = F.concat(similarity.word_list(F.col("description")),
                     F.array(F.concat(F.lit("type="), F.col("type"))),
                     F.coalesce(F.col("g"), F.array().cast("array<string>")))
    labelled = shows.select(_row_key(m["shows"]), "show_id", feats.alias("words"), F.col("rating").alias("label"))
    return _fit_and_predict(labelled, "predicted_rating")
