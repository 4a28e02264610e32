"""The five business queries, their stored views, the denormalized view and CSV export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.numbers import leading_int
from reelhouse.operators import analytics, modeling
from reelhouse.operators.modeling import CATALOGUE_DIMENSIONS, TABLE_ORDER, CatalogueModel
from reelhouse.plans.model import catalogue_model
from reelhouse.plans.records import raw_records
from reelhouse.session import new_work_dir
from reelhouse.sources import csv_export
from reelhouse.sources.store import TableStore

_DIM = {d.table: d for d in CATALOGUE_DIMENSIONS}


def linked(m: dict[str, DataFrame], table: str) -> DataFrame:
    """``(show_id, <value>)`` for each bridge row whose show is in ``shows``.

    A model still to be built from raw records gives them without its ids.
    """
    if isinstance(m, CatalogueModel):
        return m.members(table)
    d = _DIM[table]
    present = m["shows"].select("show_id").distinct()
    return (m[d.bridge].join(present, "show_id", "left_semi")
            .join(m[d.table], d.id).select("show_id", d.value))


def top_actors(m: dict[str, DataFrame], k: int = 5) -> DataFrame:
    counts = linked(m, "casting").groupBy("actor").agg(
        F.count(F.lit(1)).alias("num_shows_starred"))
    return analytics.top_k(counts, "num_shows_starred", k, ["actor"])


def genre_year_pairs(m: dict[str, DataFrame]) -> DataFrame:
    """Distinct (show_id, genre, release_year): each version's year counts."""
    years = m["shows"].select("show_id", "release_year").distinct()
    return linked(m, "genres").join(years, "show_id").distinct()


def genre_year_rollup(m: dict[str, DataFrame]) -> DataFrame:
    out = analytics.rollup_count(genre_year_pairs(m), ["genres", "release_year"], "num_shows")
    return out.orderBy(F.col("genres").asc_nulls_last(), F.col("release_year").desc_nulls_first())


def genre_yoy(m: dict[str, DataFrame]) -> DataFrame:
    counts = genre_year_pairs(m).groupBy("genres", "release_year").agg(
        F.count(F.lit(1)).alias("num_shows"))
    out = analytics.lag_delta(counts, ["genres"], "release_year", "num_shows", "diff_shows_yoy")
    return out.orderBy(F.col("genres").asc(), F.col("release_year").desc())


def movie_minutes(m: dict[str, DataFrame]) -> DataFrame:
    """Film rows of ``shows`` with their duration in minutes."""
    return (m["shows"].where(F.col("type") == "Movie")
            .withColumn("minutes", leading_int("duration")))


def duration_by_rating(m: dict[str, DataFrame]) -> DataFrame:
    return analytics.exact_stats(movie_minutes(m), ["rating"], "minutes",
                                 "avg_duration", "min_duration", "max_duration")


def top_directors(m: dict[str, DataFrame], k: int = 10) -> DataFrame:
    counts = linked(m, "directors").groupBy("director").agg(F.count(F.lit(1)).alias("num_shows"))
    return analytics.top_k(counts, "num_shows", k, ["director"])


def q1_top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five actors credited in the most shows (ties by name)."""
    return top_actors(catalogue_model(spark, data_dir))


def q2_genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows per genre and year with per-genre subtotals and a grand total."""
    return genre_year_rollup(catalogue_model(spark, data_dir))


def q2b_genre_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows per genre and year with the change from the genre's previous year."""
    return genre_yoy(catalogue_model(spark, data_dir))


def q3_duration_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean, minimum and maximum film minutes per rating."""
    return duration_by_rating(catalogue_model(spark, data_dir))


def q4_top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directors credited in the most shows (ties by name)."""
    return top_directors(catalogue_model(spark, data_dir))


# Stored view names of the business queries.
BUSINESS_VIEWS = {
    "q1_top_actors_per_num_shows": top_actors,
    "q2_num_shows_per_year_n_genre": genre_year_rollup,
    "q2_num_shows_yoy_per_genre": genre_yoy,
    "q3_movie_dur_per_content_rating": duration_by_rating,
    "q4_top_directors_per_num_shows": top_directors,
}


# The business questions and the column each one is about.
QUESTIONS = {
    "q1_top_actors": (top_actors, "actor"),
    "q2_genre_year_rollup": (genre_year_rollup, "genres"),
    "q2b_genre_yoy": (genre_yoy, "genres"),
    "q3_duration_by_rating": (duration_by_rating, "rating"),
    "q4_top_directors": (top_directors, "director"),
}


def answers(m: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the five business questions: ``(question, subject, release_year, measure, value)``."""
    parts = []
    for question, (query, subject) in QUESTIONS.items():
        found = query(m)
        year = F.col("release_year") if "release_year" in found.columns else F.lit(None)
        figures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                   for c in found.columns if c not in (subject, "release_year")]
        parts.append(found.select(F.lit(question).alias("question"), F.col(subject).alias("subject"),
                                  year.cast("bigint").alias("release_year"), F.inline(F.array(*figures))))
    return reduce(DataFrame.unionByName, parts)


def materialize_views(spark: SparkSession, m: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Store each business view once; existing views are kept as they are."""
    for name, query in BUSINESS_VIEWS.items():
        store.materialize_if_absent(name, query(m))
    counts = [store.read(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in BUSINESS_VIEWS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def materialize_business_views(spark: SparkSession, data_dir: str,
                               store: TableStore | None = None) -> DataFrame:
    """Store the five business views under their names unless they exist."""
    store = store or TableStore(spark, new_work_dir(spark, "views"))
    m = modeling.normalize(raw_records(spark, data_dir), cache=True)
    out = materialize_views(spark, m, store)
    modeling.release(m)
    return out


def denormalize(m: dict[str, DataFrame]) -> DataFrame:
    """Every shows row joined with each of its directors, actors, countries and genres.

    Each bridge is resolved against its dimension first; all joins are on
    show_id, so the fact keeps one hash partitioning through the chain, and
    the widest fan-out (actors) is joined last.
    """
    out = m["shows"]
    for table in ("directors", "countries", "genres", "casting"):
        out = out.join(linked(m, table), "show_id")
    return out.select("show_id", "type", "title", "release_year", "date_added", "rating",
                      "duration", "description", "director", "actor", "country", "genres")


DENORMALIZED_VIEW = "mat_view_all_join"


def refresh_view(store: TableStore, m: dict[str, DataFrame]) -> DataFrame:
    """Declare the denormalized view if absent, then recompute all of it."""
    return store.refresh(DENORMALIZED_VIEW, denormalize(m))


def refresh_denormalized_view(spark: SparkSession, data_dir: str,
                              store: TableStore | None = None) -> DataFrame:
    """Recompute the stored denormalized view and return its rows."""
    store = store or TableStore(spark, new_work_dir(spark, "views"))
    m = catalogue_model(spark, data_dir)
    out = refresh_view(store, m)
    modeling.release(m)
    return out


def export_catalogue_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the nine tables and the denormalized view as headed CSV.

    Returns one row per exported table with the number of data lines read
    back from its CSV output.
    """
    out_dir = out_dir or new_work_dir(spark, "export")
    m = modeling.normalize(raw_records(spark, data_dir), cache=True)
    store = TableStore(spark, f"{out_dir}/_tables")
    stored = store.publish({name: m[name] for name in TABLE_ORDER})
    modeling.release(m)
    stored[DENORMALIZED_VIEW] = store.overwrite(DENORMALIZED_VIEW, denormalize(stored))
    counts = []
    for name, df in stored.items():
        back = csv_export.write_csv(df, f"{out_dir}/{name}")
        counts.append(back.agg(F.count(F.lit(1)).alias("data_rows"))
                      .select(F.lit(name).alias("table_name"), "data_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def shows_lost_in_denormalized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows the denormalized view leaves out, with the bridges that have no link for them.

    The view is an inner join across all four bridges, so a show with no
    director (most series), or whose list held only empty items, vanishes
    from it; this report makes that loss visible.
    """
    m = catalogue_model(spark, data_dir)
    shows = m["shows"].select("show_id").distinct()
    flags = [shows.join(m[d.bridge].select("show_id").distinct(), "show_id", "left_anti")
             .select("show_id", F.lit(d.bridge).alias("bridge")) for d in CATALOGUE_DIMENSIONS]
    missing = flags[0]
    for f in flags[1:]:
        missing = missing.unionByName(f)
    return missing.groupBy("show_id").agg(
        F.array_sort(F.collect_list("bridge")).alias("missing_bridges"))
