"""Catalogue reports and change-feed jobs against plain SQL and a sequential replay."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from reelhouse.plans import duckdb_sql, feed, insights
from tests.feed_replay import replay
from tests.support import _norm, assert_same

CASES = [
    (insights.titles_added_per_month, duckdb_sql.TITLES_ADDED_PER_MONTH),
    (insights.catalogue_lag_years, duckdb_sql.CATALOGUE_LAG_YEARS),
    (insights.country_genre_counts, duckdb_sql.COUNTRY_GENRE_COUNTS),
    (insights.top_countries_per_year, duckdb_sql.TOP_COUNTRIES_PER_YEAR),
    (insights.actor_career_span, duckdb_sql.ACTOR_CAREER_SPAN),
    (insights.director_movie_duration_stats, duckdb_sql.DIRECTOR_MOVIE_DURATION_STATS),
    (insights.genre_share_per_year, duckdb_sql.GENRE_SHARE_PER_YEAR),
    (insights.season_count_distribution, duckdb_sql.SEASON_COUNT_DISTRIBUTION),
    (insights.genre_cooccurrence, duckdb_sql.GENRE_COOCCURRENCE),
    (insights.country_pair_coproductions, duckdb_sql.COUNTRY_PAIR_COPRODUCTIONS),
    (insights.costar_pairs, duckdb_sql.COSTAR_PAIRS),
    (insights.director_actor_collaborations, duckdb_sql.DIRECTOR_ACTOR_COLLABORATIONS),
    (insights.cast_size_distribution, duckdb_sql.CAST_SIZE_DISTRIBUTION),
    (insights.yoy_titles_per_country, duckdb_sql.YOY_TITLES_PER_COUNTRY),
    (insights.running_titles_by_date_added, duckdb_sql.RUNNING_TITLES_BY_DATE_ADDED),
    (insights.genre_rating_cube, duckdb_sql.GENRE_RATING_CUBE),
    (insights.top_actor_per_genre, duckdb_sql.TOP_ACTOR_PER_GENRE),
    (insights.director_also_actor, duckdb_sql.DIRECTOR_ALSO_ACTOR),
    (feed.duplicate_update_events, duckdb_sql.DUPLICATE_UPDATE_EVENTS),
    (feed.most_changed_shows, duckdb_sql.MOST_CHANGED_SHOWS),
    (feed.late_update_report, duckdb_sql.LATE_UPDATE_REPORT),
    (feed.orphan_title_updates, duckdb_sql.ORPHAN_TITLE_UPDATES),
    (feed.update_arrival_latency, duckdb_sql.UPDATE_ARRIVAL_LATENCY),
    (feed.show_change_history, duckdb_sql.SHOW_CHANGE_HISTORY),
    (feed.field_change_counts, duckdb_sql.FIELD_CHANGE_COUNTS),
]


def _folders(root):
    return [os.path.join(root, n) for n in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, n))]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, query, sql):
    for folder in _folders(data_root):
        assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("before", [None, feed.SNAPSHOT_MOMENT])
def test_merge_matches_replay(spark, data_root, before):
    for folder in _folders(data_root):
        recs = pd.read_parquet(os.path.join(folder, "title_records.parquet"))
        ups = pd.read_parquet(os.path.join(folder, "title_updates.parquet"))
        job = feed.catalogue_snapshot_as_of(spark, folder) if before else feed.apply_title_updates(spark, folder)
        got = sorted((tuple(_norm(v) for v in r) for r in job.collect()), key=repr)
        want = sorted((tuple(_norm(v) for v in r) for r in replay(recs, ups, before)), key=repr)
        assert got == want
