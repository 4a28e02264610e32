"""Probabilistic linking of two lists of people that share no id.

How much an agreement or an error tells is learned from the data by
expectation maximization.  That needs only the number of pairs per pattern of
agreement (72 at most), and pairs are never listed person by person: people
with equal name, year and role are compared once, and those of one last name
whose first names have nothing in common are counted by year and role.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage

LEVELS = {"first": ("equal", "near", "other"), "last": ("equal", "near"),
          "year": ("equal", "one apart", "other", "unknown"), "role": ("agrees", "differs", "unknown")}
FIELDS = tuple(LEVELS)
_SHAPE = tuple(len(levels) for levels in LEVELS.values())


def year_level(a: Column, b: Column) -> Column:
    apart = F.abs(a - b)
    return F.when(apart == 0, 0).when(apart == 1, 1).when(apart > 1, 2).otherwise(3)


def role_level(member: Column, person: Column) -> Column:
    return F.when((member == person) | (member.isNotNull() & (person == "both")), 0).when(member != person, 1).otherwise(2)


def match_probabilities(pairs: np.ndarray, tolerance: float = 1e-9) -> tuple[np.ndarray, list[np.ndarray]]:
    """Match probability of every pattern, and per field how much likelier each level is in a match.

    ``pairs`` holds the number of pairs per pattern, one axis per field.
    Matches start as the pairs with equal names; then the frequencies of the
    levels and the probabilities are estimated in turn until none changes.
    """
    pairs = pairs.astype(float)
    probability = np.full(_SHAPE, 0.01)
    probability[0, 0] = 0.9
    occurs = pairs > 0
    axes = range(len(_SHAPE))
    while True:
        likelihood = []
        for weight in (pairs * probability, pairs * (1 - probability)):
            total = weight.sum()
            levels = [weight.sum(axis=tuple(a for a in axes if a != axis)) / (total or 1.0) for axis in axes]
            likelihood.append((total, levels))
        (matches, m), (others, u) = likelihood
        is_match = matches * np.einsum("a,b,c,d->abcd", *m)
        is_other = others * np.einsum("a,b,c,d->abcd", *u)
        both = is_match + is_other
        updated = np.divide(is_match, both, out=np.zeros(_SHAPE), where=both > 0)
        change = np.abs(updated - probability)[occurs].max(initial=0.0)
        probability = updated
        if change <= tolerance:
            return probability, [np.divide(a, b, out=np.full(a.shape, np.inf), where=b > 0) for a, b in zip(m, u)]


def _profiles(people: DataFrame, keys: list[str], side: str) -> DataFrame:
    """People with equal ``keys`` as one row: their number and smallest id."""
    return people.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).select(
        *[F.col(c).alias(f"{side}_{c}") for c in (*keys, "n", "id")])


def _compared(members: DataFrame, persons: DataFrame, keys: list[str], names: list[DataFrame]) -> DataFrame:
    """Pairs of profiles whose names are linked, with their levels of year and role."""
    pairs = _profiles(members, keys, "m")
    for links in names:
        pairs = pairs.join(links, [c for c in links.columns if c.startswith("m_")])
    persons = _profiles(persons, keys, "p")
    return pairs.join(persons, [f"p_{c}" for c in keys if c in ("first", "last")]).withColumns({
        "year": year_level(F.col("m_year"), F.col("p_year")), "role": role_level(F.col("m_role"), F.col("p_role"))})


def _counts(pairs: DataFrame, fields: tuple[str, ...]) -> np.ndarray:
    out = np.zeros([len(LEVELS[f]) for f in fields])
    # one row per pattern
    for row in pairs.groupBy(*fields).agg(F.sum(F.col("m_n") * F.col("p_n")).alias("pairs")).collect():
        out[tuple(row[f] for f in fields)] = row.pairs
    return out


def link_people(members: DataFrame, persons: DataFrame, near_names) -> DataFrame:
    """``(id, person_id, match_probability)``: for each member the likeliest of ``persons``.

    Both tables have ``id``, ``first``, ``last``, ``year`` and ``role``.
    Members are compared with everyone whose last name is equal or near;
    ``near_names(names, column)`` gives the unordered pairs of near names.
    Ties go to the smallest person id; a member compared with no one gets NULLs.
    """
    def linked(field: str) -> DataFrame:
        names = members.select(field).unionByName(persons.select(field)).distinct()
        near = near_names(names, field).toDF("a", "b")
        level = lambda a, b, n: F.struct(F.col(a).alias(f"m_{field}"), F.col(b).alias(f"p_{field}"), F.lit(n).alias(field))
        both = near.select(F.explode(F.array(level("a", "b", 1), level("b", "a", 1))).alias("l")).select("l.*")
        return cut_lineage(names.select(level(field, field, 0).alias("l")).select("l.*").unionByName(both))

    first, last = linked("first"), linked("last")
    named, unnamed = ["first", "last", "year", "role"], ["last", "year", "role"]
    alike = cut_lineage(_compared(members, persons, named, [last, first]))
    everyone = cut_lineage(_compared(members, persons, unnamed, [last]))
    pairs = _counts(alike, FIELDS)
    pairs[2] = _counts(everyone, FIELDS[1:]) - pairs.sum(axis=0)
    probability, likelier = match_probabilities(pairs)
    if likelier[0][2] > likelier[0][:2].min():
        # different first names speak for a match here, so those pairs need their own smallest ids
        by_name = _profiles(members, named, "m").join(last, "m_last").join(_profiles(persons, named, "p"), "p_last")
        everyone = by_name.join(first, ["m_first", "p_first"], "left_anti").withColumns({
            "year": year_level(F.col("m_year"), F.col("p_year")), "role": role_level(F.col("m_role"), F.col("p_role"))})
    scores = members.sparkSession.createDataFrame(
        [(*map(int, at), float(p)) for at, p in np.ndenumerate(probability)],
        ", ".join(f"{f} int" for f in FIELDS) + ", probability double")

    def best(found: DataFrame, keys: list[str]) -> DataFrame:
        choice = F.max_by(F.struct("p_id", "probability"), F.struct("probability", -F.col("p_id")))
        return found.join(F.broadcast(scores), list(FIELDS)).groupBy(
            _profile([F.col(f"m_{k}") for k in keys]).alias("profile")).agg(choice.alias("best"))

    other_keys = named if "m_first" in everyone.columns else unnamed
    by_alike = best(alike, named).toDF("named", "alike")
    by_other = best(everyone.withColumn("first", F.lit(2)), other_keys).toDF("unnamed", "other")
    keyed = members.select("id", _profile([F.col(k) for k in named]).alias("named"),
                           _profile([F.col(k) for k in other_keys]).alias("unnamed"))
    a, b = F.col("alike"), F.col("other")
    first_wins = b.isNull() | (a.probability > b.probability) | ((a.probability == b.probability) & (a.p_id <= b.p_id))
    return (keyed.join(by_alike, "named", "left").join(by_other, "unnamed", "left")
            .withColumn("best", F.when(a.isNotNull() & first_wins, a).otherwise(b))
            .select("id", F.col("best.p_id").alias("person_id"), F.col("best.probability").alias("match_probability")))


def _profile(values: list[Column]) -> Column:
    """Equal for equal values, NULLs included."""
    return F.to_json(F.struct(*[v.alias(f"k{i}") for i, v in enumerate(values)]))
