"""People in the credits: registry lookups, name variants, misspellings, stage chains."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key
from reelhouse.functions.text import RAW_COLUMNS, is_missing, split_tokens, trim_spaces
from reelhouse.operators import modeling
from reelhouse.operators.linkage import link_people
from reelhouse.operators.stages import BridgeLookup, TrimStringColumns
from reelhouse.plans.model import build_fact_shows, catalogue_model
from reelhouse.plans.records import duration_in_rating, raw_records
from reelhouse.session import cut_lineage, new_work_dir, read_table
from reelhouse.sources.store import TableStore

log = logging.getLogger(__name__)

# Credit roles and the raw list column each comes from.
ROLES = {"actor": "cast", "director": "director"}

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CORRECTED_TABLE = "corrected_records"


def credits(raw: DataFrame) -> DataFrame:
    """Distinct ``(show_id, role, name)`` of the raw cast and director lists."""
    cells = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.col(col).alias("cell"))
                                for role, col in ROLES.items()]))
    per_cell = raw.select("show_id", cells.alias("c")).select("show_id", "c.role", "c.cell")
    return (per_cell.where(~is_missing("cell"))
            .select("show_id", "role", F.explode(split_tokens("cell")).alias("name"))
            .distinct())


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_registry")


def exact_lookup(creds: DataFrame, people: DataFrame) -> DataFrame:
    """Each credit with the smallest person id whose full name equals it exactly."""
    by_name = people.groupBy(F.col("full_name").alias("name")).agg(
        F.min("person_id").alias("person_id"))
    return creds.join(by_name, "name", "left").select("show_id", "role", "name", "person_id")


def credit_registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw credit looked up by exact full name (unmatched keep a NULL id)."""
    return exact_lookup(credits(raw_records(spark, data_dir)), registry(spark, data_dir))


def unmatched_counts(lookup: DataFrame) -> DataFrame:
    """Per role: credits, credits without a person id and distinct such names."""
    return lookup.groupBy("role").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_if(F.col("person_id").isNull()).alias("unmatched"),
        F.count_distinct(F.when(F.col("person_id").isNull(), F.col("name"))).alias(
            "distinct_unmatched"))


def unmatched_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw credit names the registry lookup leaves unmatched, per role."""
    return unmatched_counts(credit_registry_lookup(spark, data_dir))


def _keyed_spellings(people: DataFrame) -> DataFrame:
    """``(person_id, full_name, full, key)`` per full name and alias of the registry.

    Keys are computed once per distinct spelling, then joined back.
    """
    spellings = people.select("person_id", "full_name", F.col("full_name").alias("spelling"),
                              F.lit(True).alias("full")).unionByName(
        people.select("person_id", "full_name", F.explode("aliases").alias("spelling"),
                      F.lit(False).alias("full")))
    keys = spellings.select("spelling").distinct().withColumn("key", name_key("spelling"))
    return spellings.join(keys, "spelling").drop("spelling")


def registry_keys(people: DataFrame) -> DataFrame:
    """``(key, person_id, by_full_name)`` per matching key of the registry."""
    return (_keyed_spellings(people)
            .groupBy("key").agg(F.min("person_id").alias("person_id"),
                                F.max("full").alias("by_full_name")))


def resolve_credits(creds: DataFrame, people: DataFrame) -> DataFrame:
    names = creds.select("name").distinct().withColumn("key", name_key("name"))
    resolved = names.join(registry_keys(people), "key", "left").select(
        "name", "person_id",
        F.when(F.col("by_full_name"), F.lit("full_name"))
        .when(F.col("person_id").isNotNull(), F.lit("alias")).alias("matched_by"))
    return creds.join(resolved, "name", "left").select("show_id", "role", "name", "person_id",
                                                        "matched_by")


def resolve_credits_to_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits resolved to registry ids through case-, spacing-, form- and alias-insensitive keys."""
    return resolve_credits(credits(raw_records(spark, data_dir)), registry(spark, data_dir))


def name_corrections(names: DataFrame, people: DataFrame) -> DataFrame:
    """``(name, correct)`` for each of ``names`` that the registry spells differently.

    A name the registry holds as it is needs no correction.  Others take the
    full name with the same key, else the full name of the person with such
    an alias; the smallest person id wins.
    """
    odd = names.distinct().join(people.select(F.col("full_name").alias("name")), "name", "left_anti")
    best = _keyed_spellings(people).groupBy("key").agg(
        F.min_by("full_name", F.struct(~F.col("full"), "person_id")).alias("correct"))
    return odd.withColumn("key", name_key("name")).join(best, "key").select("name", "correct")


def _correct_names(records: DataFrame, column: str, people: DataFrame) -> DataFrame:
    """``records`` with the names in a list column spelled as in the registry, each once.

    Wrong names are looked up per distinct list, so repeated records stay
    as they are and only lists holding a wrong name are joined.
    """
    digest = F.sha2(F.col(column), 256)
    lists = (records.where(F.col(column).isNotNull())
             .select(digest.alias("_list"), F.explode(split_tokens(column)).alias("name")).distinct())
    fixes = (lists.join(name_corrections(lists.select("name"), people), "name")
             .groupBy("_list").agg(F.map_from_entries(F.collect_list(F.struct("name", "correct"))).alias("_fixes")))
    # records without a list match nothing; their ids spread them over the tasks
    keyed = records.withColumn("_list", F.coalesce(digest, F.concat(F.lit("none "), "show_id")))
    names = F.array_distinct(F.transform(split_tokens(column),
                                         lambda n: F.coalesce(F.try_element_at("_fixes", n), n)))
    return (keyed.join(fixes, "_list", "left")
            .withColumn(column, F.when(F.size(names) > 0, F.array_join(names, ", ")))
            .drop("_list", "_fixes"))


def correct_records(raw: DataFrame, people: DataFrame) -> DataFrame:
    """Raw records with recognizable errors mended, and the names of the columns that changed.

    A film duration found in ``rating`` moves to an empty ``duration``, ISO
    dates are written out like the others, and people are spelled as in the
    registry.  Missing-value markers become NULL, which does not count as a
    correction.
    """
    before = modeling.replace_null_marker(raw.select(*RAW_COLUMNS))
    mended = ["cast", "date_added", "director", "duration", "rating"]
    out = before.withColumns({f"_{c}": F.col(c) for c in mended})
    swapped = F.col("_duration").isNull() & F.coalesce(duration_in_rating("_rating"), F.lit(False))
    iso = F.when(trim_spaces("date_added").rlike(ISO_DATE), F.try_to_date(trim_spaces("date_added"), "yyyy-MM-dd"))
    out = out.withColumns({
        "duration": F.when(swapped, trim_spaces("_rating")).otherwise(F.col("duration")),
        "rating": F.when(~swapped, F.col("rating")),
        "date_added": F.coalesce(F.date_format(iso, "MMMM d, yyyy"), "date_added")})
    for column in ROLES.values():
        out = _correct_names(out, column, people)
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in mended]
    return out.select(*RAW_COLUMNS, F.array_compact(F.array(*changed)).alias("corrections"))


def correct_raw_records(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Correct the raw snapshot against the person registry and store the result."""
    store = store or TableStore(spark, new_work_dir(spark, "corrected"))
    return store.overwrite(CORRECTED_TABLE, correct_records(raw_records(spark, data_dir), registry(spark, data_dir)))


def _people_links(m: dict[str, DataFrame]) -> DataFrame:
    d = m["rt_show_directors"].join(m["directors"], "director_id").select(
        "show_id", F.col("director").alias("name"))
    a = m["rt_show_casting"].join(m["casting"], "actor_id").select(
        "show_id", F.col("actor").alias("name"))
    return d.unionByName(a)


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited names that share a key with another spelling, with their show counts."""
    m = catalogue_model(spark, data_dir)
    names = (m["directors"].select(F.col("director").alias("name"))
             .unionByName(m["casting"].select(F.col("actor").alias("name"))).distinct())
    keyed = names.withColumn("name_key", name_key("name"))
    shared = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keyed.join(shared.select("name_key"), "name_key")
    shows = (_people_links(m).join(members.select("name"), "name", "left_semi")
             .distinct().groupBy("name").agg(F.count(F.lit(1)).alias("shows")))
    return members.join(shows, "name", "left").select(
        "name_key", "name", F.coalesce("shows", F.lit(0)).alias("shows"))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct show ids sharing a normalized title, type and release year.

    The list of ids is the report's content; it holds one entry per id in
    the group, so it is as large as the group it describes.
    """
    shows = build_fact_shows(spark, data_dir).select("show_id", "title", "type", "release_year")
    keys = shows.select("title").distinct().withColumn("title_key", name_key("title"))
    ids = shows.join(keys, "title").select("title_key", "type", "release_year", "show_id").distinct()
    return (ids.groupBy("title_key", "type", "release_year")
            .agg(F.array_sort(F.collect_list("show_id")).alias("show_ids"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def _one_edit_apart(a: str, b: str) -> F.Column:
    """True when one insertion, deletion, substitution or swap of neighbours turns column a into b."""
    x, y = F.col(a), F.col(b)
    edits = F.levenshtein(x, y)

    def swapped(i):
        return F.concat(F.substring(x, 1, i - 1), F.substring(x, i + 1, 1), F.substring(x, i, 1), F.substring(x, i + 2, 1 << 30))

    # a swap counts as two edits and needs two characters
    swap = F.when((edits == 2) & (F.length(x) == F.length(y)),
                  F.exists(F.sequence(F.lit(1), F.greatest(F.length(x) - 1, F.lit(1))), lambda i: swapped(i) == y))
    return (edits == 1) | F.coalesce(swap, F.lit(False))


def deletion_keys(col: str) -> F.Column:
    """The name itself and every string made by deleting one of its code points."""
    c = F.col(col)
    variants = F.transform(F.sequence(F.lit(0), F.greatest(F.length(c) - 1, F.lit(0))),
                           lambda i: F.concat(F.substring(c, 1, i), F.substring(c, i + 2, 1 << 30)))
    return F.array_distinct(F.concat(F.array(c), F.when(F.length(c) > 0, variants)
                                     .otherwise(F.array().cast("array<string>"))))


def one_edit_pairs(names: DataFrame, col: str = "name") -> DataFrame:
    """Unordered pairs of distinct names exactly one edit apart.

    Two names one insertion, deletion, substitution or adjacent swap apart
    always share a deletion key, so candidates come from an equi-join on
    those keys (never from all pairs); each candidate is then checked
    exactly.
    """
    keyed = names.select(F.col(col).alias("n")).distinct().select(
        "n", F.explode(deletion_keys("n")).alias("k"))
    left = keyed.select(F.col("n").alias("name_a"), "k")
    right = keyed.select(F.col("n").alias("name_b"), "k")
    cand = left.join(right, "k").where(F.col("name_a") < F.col("name_b")).select(
        "name_a", "name_b").distinct()
    return cand.where(_one_edit_apart("name_a", "name_b"))


def fuzzy_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of credited names one typing error apart."""
    m = catalogue_model(spark, data_dir)
    names = (m["directors"].select(F.col("director").alias("name"))
             .unionByName(m["casting"].select(F.col("actor").alias("name"))))
    return one_edit_pairs(names)


def _named_people(people: DataFrame, id_col: str, name_col: str, role_col: str) -> DataFrame:
    """``(id, first, last, year, role)``: the first and last word of each name's key."""
    keys = people.select(name_col).distinct().withColumn("key", name_key(name_col))
    words = F.split("key", " ")
    return people.join(keys, name_col).select(
        F.col(id_col).alias("id"), words[0].alias("first"), F.element_at(words, -1).alias("last"),
        F.col("first_credit_year").alias("year"), F.col(role_col).alias("role"))


def link_guild_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry person each guild member most probably is, with the probability of the match."""
    members = _named_people(read_table(spark, data_dir, "guild_members"), "member_id", "name", "role")
    persons = _named_people(registry(spark, data_dir), "person_id", "full_name", "primary_role")
    return link_people(cut_lineage(members), cut_lineage(persons), one_edit_pairs).withColumnRenamed("id", "member_id")


def cleaning_stage_chain(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Trim, then look cast tokens up in the casting dimension, as one stage pipeline.

    With ``report`` the number of tokens left without an actor id is logged
    (it runs one counting job).
    """
    raw = raw_records(spark, data_dir)
    m = modeling.normalize(raw)
    stages = [TrimStringColumns(),
              BridgeLookup(m["casting"], listCol="cast", valueCol="actor", idCol="actor_id")]
    out = Pipeline(stages=stages).fit(raw).transform(raw).select("show_id", "token", "actor_id")
    if report:
        log.warning("cast tokens without an actor id: %d", BridgeLookup.unmatched(out, "actor_id"))
    return out

