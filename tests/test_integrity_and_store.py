"""Key checks, cascades, validation before publishing, and stored-view semantics."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelhouse.operators import modeling
from reelhouse.plans import business, model
from reelhouse.plans.records import raw_records
from reelhouse.sources.store import TableStore
from tests.support import spark_rows


def test_validation_blocks_publishing(spark, sf001, workdir):
    tables = dict(model.catalogue_model(spark, sf001))
    tables.pop("_kept")
    genres = tables["genres"]
    tables["genres"] = genres.where(F.col("genre_id") != genres.agg(F.min("genre_id")).first()[0])
    tables["shows"] = tables["shows"].unionByName(tables["shows"].limit(1))
    store = TableStore(spark, workdir)
    report = {r.constraint_name: r.violations for r in model.validate_and_publish(tables, store).collect()}
    assert len(report) == 17
    assert report["pk_shows"] >= 1 and report["fk_rt_show_genres_genre_id"] >= 1
    assert not store.exists("shows")


def test_clean_model_is_published(spark, sf001, workdir):
    raw = raw_records(spark, sf001).dropDuplicates(["show_id"])
    tables = modeling.normalize(raw)
    store = TableStore(spark, workdir)
    report = model.validate_and_publish(tables, store)
    assert report.where("violations > 0").isEmpty()
    assert all(store.exists(n) for n in modeling.TABLE_ORDER)


def test_cascades(spark, sf001):
    deleted = {r.show_id for r in spark.read.parquet(os.path.join(sf001, "title_updates.parquet"))
               .where("op = 'delete'").select("show_id").distinct().collect()}
    out = model.cascade_delete_shows(spark, sf001)
    assert not ({r.show_id for r in out.collect()} & deleted)
    assert out.groupBy("bridge", "show_id", "member_id").count().where("count > 1").isEmpty()
    rekeyed = model.cascade_rekey_shows(spark, sf001)
    assert rekeyed.groupBy("bridge", "show_id", "member_id").count().where("count > 1").isEmpty()
    before = model.build_bridges(spark, sf001).count()
    assert rekeyed.count() <= before


def test_views_materialize_once_and_refresh(spark, sf001, workdir):
    store = TableStore(spark, workdir)
    m = model.catalogue_model(spark, sf001)
    first = {r.view_name: r.row_count for r in business.materialize_views(spark, m, store).collect()}
    assert first["q1_top_actors_per_num_shows"] == 5
    stale = spark.createDataFrame([("nobody", 1)], "actor string, num_shows_starred long")
    assert not store.materialize_if_absent("q1_top_actors_per_num_shows", stale)
    again = {r.view_name: r.row_count for r in business.materialize_views(spark, m, store).collect()}
    assert again == first
    small = m["shows"].limit(3)
    view = business.refresh_view(store, {**dict(m), "shows": small})
    few = view.count()
    assert view.select("show_id").distinct().count() <= 3
    full = business.refresh_view(store, m)
    assert full.count() >= few


def test_reports_from_stored_tables_equal_those_from_raw_records(spark, sf001, workdir):
    store = TableStore(spark, f"{workdir}/catalogue")
    model.normalize_catalogue(spark, sf001, store)
    stored, fresh = model.stored_model(store), model.catalogue_model(spark, sf001)
    for name, report in business.BUSINESS_VIEWS.items():
        rows = report(stored).collect()  # in the report's own order
        assert rows and rows == report(fresh).collect(), name
    assert spark_rows(business.denormalize(stored)) == spark_rows(business.denormalize(fresh))


def test_store_versions_never_delete(spark, workdir):
    store = TableStore(spark, workdir)
    a = spark.createDataFrame([(1,)], "x long")
    b = spark.createDataFrame([(2,), (3,)], "x long")
    store.overwrite("t", a)
    first = store.version("t")
    store.overwrite("t", b)
    assert store.version("t") > first
    assert [r.x for r in spark.read.parquet(store.path("t", first)).collect()] == [1]
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    store.publish({"t": a, "u": b})
    assert store.version("t") == store.version("u")
    assert not store.exists("missing") and not store.has_rows("missing")
    store.declare("e", a)
    assert store.exists("e") and not store.has_rows("e")
    assert store.stage_if_empty("e", b) and store.read("e").count() == 2
    assert not store.stage_if_empty("e", a)


def test_cascades_replace_shows_and_bridges_together(spark, sf001, workdir):
    from reelhouse.plans import model
    from reelhouse.sources.store import TableStore

    before = {r.show_id for r in model.build_fact_shows(spark, sf001).select("show_id").collect()}
    updates = spark.read.parquet(f"{sf001}/title_updates.parquet")
    deleted = {r.show_id for r in updates.where("op = 'delete'").select("show_id").collect()}
    moved = dict(model.rekey_mapping(updates).select("show_id", "new_show_id").collect())
    for job, want in ((model.cascade_delete_shows, before - deleted),
                      (model.cascade_rekey_shows, {moved.get(s, s) for s in before})):
        store = TableStore(spark, f"{workdir}/{job.__name__}")
        job(spark, sf001, store)
        assert want != before
        assert {r.show_id for r in store.read("shows").collect()} == want
        linked = {r.show_id for r in store.read("rt_show_genres").select("show_id").distinct().collect()}
        assert linked and linked <= want
