"""Record cleaning, model building and business queries against plain SQL statements."""

from __future__ import annotations

import os

import pytest

from reelhouse.plans import business, duckdb_sql, model, records
from tests.support import assert_same

CASES = [
    (records.replace_null_marker, duckdb_sql.REPLACE_NULL_MARKER),
    (records.drop_incomplete_rows, duckdb_sql.DROP_INCOMPLETE_ROWS),
    (records.trim_strings, duckdb_sql.TRIM_STRINGS),
    (records.explode_list_values, duckdb_sql.EXPLODE_LIST_VALUES),
    (records.explode_show_tokens, duckdb_sql.EXPLODE_SHOW_TOKENS),
    (records.raw_token_split, duckdb_sql.RAW_TOKEN_SPLIT),
    (records.parse_dates, duckdb_sql.PARSE_DATE_ADDED),
    (records.collapse_description_newlines, duckdb_sql.COLLAPSE_DESCRIPTION_NEWLINES),
    (records.parse_duration, duckdb_sql.PARSE_DURATION),
    (records.dedupe_raw_records, duckdb_sql.DEDUPE_RAW_RECORDS),
    (records.record_occurrence_numbers, duckdb_sql.RECORD_OCCURRENCE_NUMBERS),
    (records.raw_show_id_duplicates, duckdb_sql.RAW_SHOW_ID_DUPLICATES),
    (records.data_quality_profile, duckdb_sql.DATA_QUALITY_PROFILE),
    (records.invalid_date_report, duckdb_sql.INVALID_DATE_REPORT),
    (records.rating_duration_swaps, duckdb_sql.RATING_DURATION_SWAPS),
    (model.build_fact_shows, duckdb_sql.BUILD_FACT_SHOWS),
    (model.build_dimensions, duckdb_sql.BUILD_DIMENSIONS),
    (model.build_bridges, duckdb_sql.BUILD_BRIDGES),
    (model.normalize_catalogue, duckdb_sql.NORMALIZE_CATALOGUE),
    (business.q1_top_actors, duckdb_sql.Q1_TOP_ACTORS),
    (business.q2_genre_year_rollup, duckdb_sql.Q2_GENRE_YEAR_ROLLUP),
    (business.q2b_genre_yoy, duckdb_sql.Q2B_GENRE_YOY),
    (business.q3_duration_by_rating, duckdb_sql.Q3_DURATION_BY_RATING),
    (business.q4_top_directors, duckdb_sql.Q4_TOP_DIRECTORS),
    (business.shows_lost_in_denormalized_view, duckdb_sql.SHOWS_LOST_IN_DENORMALIZED_VIEW),
]


def _folders(root):
    names = ["sf0.001", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, query, sql):
    for folder in _folders(data_root):
        assert_same(query(spark, folder), folder, sql)
