"""Analytical reports over the normalized catalogue.

Counts are of distinct show ids.  Reports that pair two members of one show
(genre pairs, co-productions, co-stars) join a show's bridge rows with each
other: the work per show is bounded by the length of its lists, never by
the size of the catalogue, and pairs are counted with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import leading_int
from reelhouse.operators import analytics
from reelhouse.plans.business import linked, movie_minutes
from reelhouse.plans.model import build_fact_shows, catalogue_model


def _count_shows(df: DataFrame, keys: list[str], out: str = "titles") -> DataFrame:
    """Distinct show ids per key (de-duplicated first, then counted map-side)."""
    return df.select(*keys, "show_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def titles_added_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows added per calendar month and type."""
    shows = build_fact_shows(spark, data_dir).withColumn("month", F.trunc("date_added", "month"))
    return _count_shows(shows, ["month", "type"])


def catalogue_lag_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years from release to addition, per type."""
    shows = build_fact_shows(spark, data_dir).withColumn(
        "lag_years", (F.year("date_added") - F.col("release_year")).cast("long"))
    return _count_shows(shows, ["type", "lag_years"])


def country_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows per (production country, genre)."""
    m = catalogue_model(spark, data_dir)
    both = linked(m, "countries").join(linked(m, "genres"), "show_id")
    return _count_shows(both.withColumnRenamed("genres", "genre"), ["country", "genre"])


def _year_links(m: dict[str, DataFrame], table: str) -> DataFrame:
    years = m["shows"].select("show_id", "release_year").distinct()
    return linked(m, table).join(years, "show_id")


def top_countries_per_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The leading production countries of each release year, ties included."""
    m = catalogue_model(spark, data_dir)
    counts = _count_shows(_year_links(m, "countries"), ["release_year", "country"])
    w = Window.partitionBy("release_year").orderBy(F.col("titles").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def actor_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last release year and number of shows of each actor."""
    m = catalogue_model(spark, data_dir)
    return _year_links(m, "casting").groupBy("actor").agg(
        F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"),
        F.count_distinct("show_id").alias("titles"))


def director_movie_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per director with the exact mean, minimum and maximum minutes."""
    m = catalogue_model(spark, data_dir)
    d = m["rt_show_directors"].join(m["directors"], "director_id").select("show_id", "director")
    films = movie_minutes(m).select("show_id", "minutes").join(d, "show_id")
    stats = analytics.exact_stats(films, ["director"], "minutes", "avg_minutes",
                                  "min_minutes", "max_minutes")
    return (_count_shows(films, ["director"], "films").join(stats, "director")
            .select("director", "films", "avg_minutes", "min_minutes", "max_minutes"))


def genre_share_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of the shows of a release year that have a genre."""
    m = catalogue_model(spark, data_dir)
    links = _year_links(m, "genres").withColumnRenamed("genres", "genre")
    per_genre = _count_shows(links, ["release_year", "genre"])
    per_year = _count_shows(links, ["release_year"], "year_titles")
    return (per_genre.join(per_year, "release_year")
            .select("release_year", "genre", "titles",
                    (F.col("titles") / F.col("year_titles")).alias("share")))


def season_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series by number of seasons and rating."""
    shows = build_fact_shows(spark, data_dir).where(F.col("type") == "TV Show")
    shows = shows.where(F.col("duration").rlike("^[0-9]+ ")).withColumn(
        "seasons", leading_int("duration"))
    return _count_shows(shows.where(F.col("seasons").isNotNull()), ["seasons", "rating"])


def _pair_counts(m: dict[str, DataFrame], table: str, a: str, b: str) -> DataFrame:
    value = {"genres": "genres", "countries": "country", "casting": "actor"}[table]
    members = m[{"genres": "rt_show_genres", "countries": "rt_show_countries",
                 "casting": "rt_show_casting"}[table]].join(m[table], m[table].columns[1]) \
        .select("show_id", value)
    pairs = analytics.unordered_pairs(members, "show_id", value, a, b)
    return pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias("titles"))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shows list each pair of genres."""
    return _pair_counts(catalogue_model(spark, data_dir), "genres", "genre_a", "genre_b")


def country_pair_coproductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shows each pair of countries co-produced."""
    return _pair_counts(catalogue_model(spark, data_dir), "countries", "country_a", "country_b")


def costar_pairs(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Pairs of actors sharing at least ``min_shared`` shows (no actor is capped)."""
    out = _pair_counts(catalogue_model(spark, data_dir), "casting", "actor_a", "actor_b")
    return out.where(F.col("titles") >= min_shared).withColumnRenamed("titles", "shared")


def director_actor_collaborations(spark: SparkSession, data_dir: str, min_shows: int = 3) -> DataFrame:
    """Director and actor pairs working together on at least ``min_shows`` shows."""
    m = catalogue_model(spark, data_dir)
    d = m["rt_show_directors"].join(m["directors"], "director_id").select("show_id", "director")
    a = m["rt_show_casting"].join(m["casting"], "actor_id").select("show_id", "actor")
    return (d.join(a, "show_id").groupBy("director", "actor")
            .agg(F.count(F.lit(1)).alias("shows")).where(F.col("shows") >= min_shows))


def cast_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows by number of credited actors, per type."""
    m = catalogue_model(spark, data_dir)
    sizes = m["rt_show_casting"].groupBy("show_id").agg(F.count(F.lit(1)).alias("cast_size"))
    shows = (m["shows"].select("show_id", "type").distinct().join(sizes, "show_id", "left")
             .withColumn("cast_size", F.coalesce("cast_size", F.lit(0)).cast("long")))
    return _count_shows(shows, ["type", "cast_size"])


def yoy_titles_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows per country and year with the change from the country's previous year."""
    m = catalogue_model(spark, data_dir)
    counts = _count_shows(_year_links(m, "countries"), ["country", "release_year"])
    return analytics.lag_delta(counts, ["country"], "release_year", "titles", "diff_titles")


def running_titles_by_date_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows added per day and the catalogue's running size.

    The running total is a window over the days themselves (one row per
    calendar day), which the catalogue's time span bounds.
    """
    daily = _count_shows(build_fact_shows(spark, data_dir), ["date_added"], "added")
    w = Window.orderBy("date_added").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("added").over(w))


def genre_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows per genre and rating at every grouping level, with total flags."""
    m = catalogue_model(spark, data_dir)
    ratings = m["shows"].select("show_id", "rating").distinct()
    rows = (linked(m, "genres").withColumnRenamed("genres", "genre").join(ratings, "show_id")
            .distinct())
    return rows.cube("genre", "rating").agg(
        (F.grouping("genre") == 1).alias("genre_total"),
        (F.grouping("rating") == 1).alias("rating_total"),
        F.count_distinct("show_id").alias("titles"))


def top_actor_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actor in most shows of each genre, ties to the smaller name."""
    m = catalogue_model(spark, data_dir)
    pairs = linked(m, "genres").join(linked(m, "casting"), "show_id").withColumnRenamed(
        "genres", "genre")
    counts = _count_shows(pairs, ["genre", "actor"])
    best = F.min_by(F.struct("actor", "titles"), F.struct(-F.col("titles"), F.col("actor")))
    return counts.groupBy("genre").agg(best.alias("b")).select("genre", "b.actor", "b.titles")


def director_also_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """People credited both as director and as actor, with shows in each role."""
    m = catalogue_model(spark, data_dir)
    directed = _count_shows(linked(m, "directors").withColumnRenamed("director", "name"),
                            ["name"], "directed")
    acted = _count_shows(linked(m, "casting").withColumnRenamed("actor", "name"), ["name"], "acted")
    return directed.join(acted, "name")
