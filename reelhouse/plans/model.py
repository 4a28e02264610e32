"""Building, storing and checking the normalized catalogue model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import FACT_COLUMNS
from reelhouse.operators import integrity, modeling
from reelhouse.operators.discovery import discover_relations
from reelhouse.operators.modeling import CATALOGUE_DIMENSIONS, TABLE_ORDER
from reelhouse.plans.records import raw_records
from reelhouse.session import cut_lineage, new_work_dir, read_table
from reelhouse.sources.store import TableStore

# The model's nine primary keys and eight foreign keys.
PRIMARY_KEYS = [integrity.PrimaryKey("shows", ("show_id",))] + [
    integrity.PrimaryKey(d.table, (d.id,)) for d in CATALOGUE_DIMENSIONS] + [
    integrity.PrimaryKey(d.bridge, ("show_id", d.id)) for d in CATALOGUE_DIMENSIONS]
FOREIGN_KEYS = [fk for d in CATALOGUE_DIMENSIONS for fk in (
    integrity.ForeignKey(d.bridge, "show_id", "shows", "show_id"),
    integrity.ForeignKey(d.bridge, d.id, d.table, d.id))]

# Tables of the same data folder that are searched for relations beside the model's.
TRADE_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region")


def catalogue_model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The nine tables built from the raw snapshot (lazy, kept rows cached)."""
    return modeling.normalize(raw_records(spark, data_dir))


def stored_model(store: TableStore) -> dict[str, DataFrame]:
    """The nine tables as they are stored; reports take them like a freshly built model."""
    return {name: store.read(name) for name in TABLE_ORDER}


def stage_model(store: TableStore, tables: dict[str, DataFrame]) -> tuple[int, dict[str, DataFrame]]:
    """Write the nine tables as one uncommitted version of the store.

    Dimensions are written first and bridges resolve tokens against the
    written dimensions, so member ids are computed once.
    """
    dims = {d.table: tables[d.table] for d in CATALOGUE_DIMENSIONS}
    version, staged = store.stage(dims)
    if hasattr(tables, "use"):
        for name, df in staged.items():
            tables.use(name, df)
    rest = {name: tables[name] for name in TABLE_ORDER if name not in staged}
    _, more = store.stage(rest, version)
    staged.update(more)
    return version, {name: staged[name] for name in TABLE_ORDER}


def write_model(store: TableStore, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the nine stored tables together (one commit), then release cached inputs."""
    version, staged = stage_model(store, tables)
    store.commit(TABLE_ORDER, version)
    modeling.release(tables)
    return staged


def normalize_records(spark: SparkSession, raw: DataFrame,
                      store: TableStore | None = None) -> DataFrame:
    """Normalize raw records into the nine stored tables; return them in long form."""
    store = store or TableStore(spark, new_work_dir(spark, "catalogue"))
    stored = write_model(store, modeling.normalize(raw, cache=True))
    return modeling.long_form(stored)


def normalize_catalogue(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Clean the raw snapshot and write shows, four dimensions and four bridges."""
    return normalize_records(spark, raw_records(spark, data_dir), store)


def build_fact_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shows fact table: cleaned, complete, distinct rows."""
    return modeling.build_fact(modeling.clean_records(raw_records(spark, data_dir)))


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dimensions as ``(dimension, id, name)``."""
    m = catalogue_model(spark, data_dir)
    parts = [m[d.table].select(F.lit(d.table).alias("dimension"), F.col(d.id).alias("id"),
                               F.col(d.value).alias("name")) for d in CATALOGUE_DIMENSIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def bridge_members(m: dict[str, DataFrame]) -> DataFrame:
    """All bridge rows as ``(bridge, show_id, member_id, member_name)``."""
    parts = []
    for d in CATALOGUE_DIMENSIONS:
        parts.append(m[d.bridge].join(m[d.table], d.id).select(
            F.lit(d.bridge).alias("bridge"), "show_id", F.col(d.id).alias("member_id"),
            F.col(d.value).alias("member_name")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def build_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four bridges with each member's name."""
    return bridge_members(catalogue_model(spark, data_dir))


def _bridge_long(m: dict[str, DataFrame]) -> DataFrame:
    parts = [m[d.bridge].select(F.lit(d.bridge).alias("bridge"), "show_id",
                                F.col(d.id).alias("member_id")) for d in CATALOGUE_DIMENSIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def discover_table_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and references among the catalogue's nine tables and the trade tables, found from their values."""
    model = catalogue_model(spark, data_dir)
    tables = {name: cut_lineage(model[name]) for name in TABLE_ORDER}
    return discover_relations(tables | {name: read_table(spark, data_dir, name) for name in TRADE_TABLES})


def validate_model(tables: dict[str, DataFrame]) -> DataFrame:
    """The 17 constraint checks of the model, one row each."""
    return integrity.constraint_report(tables, PRIMARY_KEYS, FOREIGN_KEYS)


def validate_and_publish(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Check all constraints together; publish the nine tables only if none fails.

    The tables are written once as an uncommitted version of the store; the
    17 checks read exactly those rows, and the version is committed (made
    current, all nine at once) only when every check passes.  The report
    has one row per constraint and is small enough to bring to the driver
    for the decision.
    """
    version, staged = stage_model(store, tables)
    if hasattr(tables, "use"):
        for name, df in staged.items():
            tables.use(name, df)
    report = cut_lineage(validate_model(staged))
    if report.where("violations > 0").isEmpty():
        store.commit(TABLE_ORDER, version)
    return report


def validate_catalogue_keys(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Constraint report of the freshly built model; publishes it when clean."""
    store = store or TableStore(spark, new_work_dir(spark, "validated"))
    tables = modeling.normalize(raw_records(spark, data_dir), cache=True)
    report = validate_and_publish(tables, store)
    modeling.release(tables)
    return report


def _named_rows(m: dict[str, DataFrame]) -> DataFrame:
    """Dimension and bridge rows as ``(table_name, row_key, member, id)``, keyed by names rather than ids."""
    rows = bridge_members(m).select(F.col("bridge").alias("table_name"), F.col("show_id").alias("row_key"),
                                    F.col("member_name").alias("member"), F.col("member_id").alias("id"))
    for d in CATALOGUE_DIMENSIONS:
        rows = rows.unionByName(m[d.table].select(
            F.lit(d.table).alias("table_name"), F.col(d.value).alias("row_key"),
            F.lit(None).cast("string").alias("member"), F.col(d.id).alias("id")))
    return rows


def compare_models(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Rows that differ between two builds of the nine tables, matched by content.

    Columns: table_name, row_key (show id or member name), member (of a
    bridge row), change, old_id, new_id.  ``change`` is ``added``,
    ``removed``, ``renumbered`` (the same row under another generated id) or,
    for a show whose fact rows differ, ``changed``.
    """
    def both(rows_of) -> DataFrame:
        return (rows_of(old).withColumn("is_new", F.lit(False))
                .unionByName(rows_of(new).withColumn("is_new", F.lit(True))))

    in_old, in_new = F.max(~F.col("is_new")), F.max("is_new")
    links = (both(_named_rows).groupBy("table_name", "row_key", "member")
             .agg(F.max(F.when(~F.col("is_new"), F.col("id"))).alias("old_id"),
                  F.max(F.when(F.col("is_new"), F.col("id"))).alias("new_id"))
             .where(~F.col("old_id").eqNullSafe(F.col("new_id")))
             .withColumn("change", F.when(F.col("old_id").isNull(), "added")
                         .when(F.col("new_id").isNull(), "removed").otherwise("renumbered")))
    # a digest stands for the whole fact row, so long descriptions are not shuffled
    digest = F.sha2(F.to_json(F.struct(*FACT_COLUMNS)), 256).alias("digest")
    shows = (both(lambda m: m["shows"].select("show_id", digest)).groupBy("show_id", "digest")
             .agg(in_old.alias("in_old"), in_new.alias("in_new")).groupBy("show_id")
             .agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"),
                  F.max(F.col("in_old") != F.col("in_new")).alias("differs")).where("differs")
             .select(F.lit("shows").alias("table_name"), F.col("show_id").alias("row_key"),
                     F.lit(None).cast("string").alias("member"),
                     F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
                     .otherwise("changed").alias("change"),
                     F.lit(None).cast("string").alias("old_id"), F.lit(None).cast("string").alias("new_id")))
    return shows.unionByName(links.select(*shows.columns))


def rebuild_and_compare(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Replace the nine stored tables and return what changed.

    The new tables are written and compared while the old ones are still
    current; the comparison is stored before the new version is committed.
    """
    version, staged = stage_model(store, tables)
    changes = cut_lineage(compare_models(stored_model(store), staged))
    store.commit(TABLE_ORDER, version)
    modeling.release(tables)
    return changes


def _delete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "title_updates").where(F.col("op") == "delete")
            .select("show_id").distinct())


def _store_shows(spark: SparkSession, tables: dict[str, DataFrame], store: TableStore | None) -> DataFrame:
    """Replace ``shows`` and its bridges in one commit; returns the stored bridges in long form."""
    store = store or TableStore(spark, new_work_dir(spark, "cascade"))
    names = ["shows"] + [d.bridge for d in CATALOGUE_DIMENSIONS]
    return _bridge_long({**tables, **store.publish({name: tables[name] for name in names})})


def cascade_delete_shows(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bridges after deleting every show named by a delete event, from ``shows`` and bridges alike."""
    m = catalogue_model(spark, data_dir)
    out = integrity.cascade_delete(m, "shows", "show_id", _delete_events(spark, data_dir),
                                   [d.bridge for d in CATALOGUE_DIMENSIONS])
    return _store_shows(spark, out, store)


def rekey_mapping(updates: DataFrame) -> DataFrame:
    """``(show_id, new_show_id)`` from rekey events, the latest per old id winning."""
    rekeys = updates.where((F.col("op") == "rekey") & F.col("new_show_id").isNotNull())
    return integrity.latest_mapping(rekeys, "show_id",
                                    "new_show_id", ["changed_at", "change_id"])


def cascade_rekey_shows(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bridges after replacing show ids by their rekey events' new ids, in ``shows`` and bridges alike."""
    m = catalogue_model(spark, data_dir)
    mapping = rekey_mapping(read_table(spark, data_dir, "title_updates"))
    out = integrity.cascade_update(m, "show_id", mapping, "show_id", "new_show_id",
                                   ["shows"] + [d.bridge for d in CATALOGUE_DIMENSIONS])
    return _store_shows(spark, out, store)
