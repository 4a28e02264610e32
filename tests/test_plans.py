"""Physical plans: no cartesian products, no nested-loop joins, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelhouse.plans import business, feed, insights, model


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOINING = [business.q1_top_actors, business.q2_genre_year_rollup, business.q2b_genre_yoy,
           business.q4_top_directors, model.build_bridges, insights.costar_pairs,
           insights.country_genre_counts, insights.genre_cooccurrence,
           insights.director_actor_collaborations, insights.top_actor_per_genre,
           feed.orphan_title_updates, feed.show_change_history]


@pytest.mark.parametrize("query", JOINING, ids=[q.__name__ for q in JOINING])
def test_no_pair_explosions(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_denormalized_view_plan(spark, sf001):
    plan = _plan(business.denormalize(model.catalogue_model(spark, sf001)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("ReadSchema") <= 5  # the shows and each of the four lists, once


def test_reports_read_one_list_once(spark, sf001):
    for query in (business.q1_top_actors, business.q4_top_directors):
        assert _plan(query(spark, sf001)).count("ReadSchema") == 1


def test_feed_reports_read_only_what_they_need(spark, sf001):
    plan = _plan(feed.late_update_report(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and all("description" not in line and "cast" not in line for line in schema)
    plan = _plan(feed.duplicate_update_events(spark, sf001))
    assert any(line.strip() == "ReadSchema: struct<change_id:bigint>" for line in plan.splitlines())
