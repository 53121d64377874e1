"""Resolve the units that each request selects, without cross joining requests and units.

A *group* is the set of units with the same values for some subset of plant key, facility, generator
and name. A request's unit filters select one group, or one per name that its search matches. Those
groups form its *scope*. Requests that select the same groups share a scope, and a unit belongs to
at most sixteen groups regardless of the number of requests.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    pmod,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from idlewatt.operators.joins import lookup_join
from idlewatt.operators.rows import union_by_name
from idlewatt.operators.substring_join import substring_join
from idlewatt.session import materialize

# Null means a filter is unset. ``search`` is a lowercase substring to match in the unit's name.
UNIT_FILTERS = ("plant_key", "facility_id", "generator", "search")

_UNIT_ATTRIBUTES = ("plant_key", "facility_id", "generator", "name")

# Groups defined only by generator, or by no attribute at all, are salted to avoid join skew.
_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Scopes:
    """Requests grouped by the units that they select.

    Attributes:
        calls: The requests that may select a unit, each with its ``scope`` ID.
        members: One row per (``scope``, ``group``) pair. A scope's groups are disjoint.
        units: One row per (``group``, ``plant_key``) pair.
    """

    calls: DataFrame
    members: DataFrame
    units: DataFrame


def _match_unit_groups(filter_sets_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Map each ``filter_set`` to its groups' attributes (``traits``), where null is a wildcard.

    A search with a unit or facility filter is matched only against the names of that unit or
    facility. Other searches are matched against all names.
    """
    searches_df = filter_sets_df.where(isnotnull("search"))
    matched_dfs = [filter_sets_df.where(isnull("search"))]
    for join_key in ("plant_key", "facility_id"):
        candidates_df = lookup_join(
            searches_df,
            units_df.select(join_key, "name").distinct(),
            [join_key],
            "inner",
        )
        matched_dfs.append(candidates_df.where(col("name").contains(col("search"))))
        searches_df = searches_df.where(isnull(join_key))
    matched_names_df = substring_join(units_df, "name", searches_df, "search")
    matched_dfs.append(lookup_join(matched_names_df, searches_df, ["search"], "inner"))
    return union_by_name(matched_dfs).select(
        "filter_set", struct(*_UNIT_ATTRIBUTES).alias("traits")
    )


def _deduplicate_scopes(selected_groups_df: DataFrame) -> DataFrame:
    """Set each filter set's ``scope`` to the lowest filter set ID that selects the same groups.

    Selections are compared by their size and an order-independent 128-bit digest.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "group")) for seed in ("high", "low")]
    digests_df = selected_groups_df.groupBy("filter_set").agg(
        array(count("*"), *hashes).alias("digest")
    )
    scopes_df = digests_df.groupBy("digest").agg(F.min("filter_set").alias("scope"))
    return lookup_join(digests_df, scopes_df, ["digest"]).drop("digest")


def _hash_group_attributes() -> Column:
    """Build a compact group key as a 128-bit digest of its attributes, which may be long."""
    return unhex(md5(to_json("traits"))).alias("group")


def _expand_groups_to_units(
    selected_groups_df: DataFrame, units_df: DataFrame
) -> DataFrame:
    """Return the units in each selected group by joining on every subset of their attributes."""
    attribute_subsets = [
        struct(
            *[
                when(lit(include), col(name)).alias(name)
                for name, include in zip(_UNIT_ATTRIBUTES, mask)
            ]
        )
        for mask in product((True, False), repeat=len(_UNIT_ATTRIBUTES))
    ]
    is_unset = {name: isnull(f"traits.{name}") for name in _UNIT_ATTRIBUTES}
    num_salts = when(
        is_unset["plant_key"] & is_unset["facility_id"] & is_unset["name"],
        _SALT_BUCKETS,
    ).otherwise(1)
    salted_groups_df = (
        selected_groups_df.select("traits")
        .distinct()
        .select(
            "traits",
            _hash_group_attributes(),
            explode(sequence(lit(0), num_salts - 1)).alias("salt"),
        )
    )
    salted_units_df = units_df.select(
        "plant_key", explode(array_distinct(array(attribute_subsets))).alias("traits")
    ).withColumn("salt", pmod(F.hash("plant_key"), num_salts))
    return lookup_join(
        salted_units_df, salted_groups_df, ["traits", "salt"], "inner"
    ).select("group", "plant_key")


def resolve_scopes(
    requests: DataFrame, outages: DataFrame, plants: DataFrame
) -> Scopes:
    """Resolve each request's scope over all units with events, including any with no plant row."""
    lowercase_name = lower("plant_name").alias("name")
    attributes_df = plants.select(
        "plant_key", "facility_id", "generator", lowercase_name
    )
    units_df = materialize(
        outages.select("plant_key").distinct().join(attributes_df, "plant_key", "left")
    )
    requests = requests.withColumn("filters", to_json(struct(*UNIT_FILTERS)))
    filter_sets_df = materialize(
        requests.groupBy("filters", *UNIT_FILTERS).agg(
            F.min("request_id").alias("filter_set")
        )
    )
    selected_groups_df = materialize(
        _match_unit_groups(filter_sets_df, units_df).select(
            "*", _hash_group_attributes()
        )
    )
    scopes_df = materialize(
        filter_sets_df.join(_deduplicate_scopes(selected_groups_df), "filter_set")
    )

    canonical_sets_df = scopes_df.where(col("filter_set") == col("scope")).select(
        "filter_set", "scope"
    )
    return Scopes(
        lookup_join(
            requests, scopes_df.select("filters", "scope"), ["filters"], "inner"
        ).drop("filters"),
        lookup_join(
            selected_groups_df, canonical_sets_df, ["filter_set"], "inner"
        ).select("scope", "group"),
        materialize(_expand_groups_to_units(selected_groups_df, units_df)),
    )
