"""Connected components of sites that share drivers, directly or transitively.

Two sites are linked if at least two accounts charge at both. Enumerating every account's site pairs
would be quadratic, because a fleet may charge at every site, so accounts are split into two types:

* Private accounts visit at most ``max_private_sites`` sites and therefore generate few pairs.
* Fleet accounts are never expanded into site pairs. Sites with the same set of fleets form an
  equivalence class, represented by its minimum site (``leader``). Classes are hashed into blocks,
  and each pair of blocks is compared in one task, which returns only each class's linked site count
  and one edge to its local component root.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltledger.analytics.accounts import HAS_USER_ID
from voltledger.functions.columns import aliased_exprs
from voltledger.operators.components import connected_components, find_local_roots
from voltledger.operators.joins import join_lookup
from voltledger.operators.sizing import get_shuffle_partitions
from voltledger.sources.scratch import materialize
from voltledger.tasks import register_pickle_by_value

MAX_PRIVATE_SITES = 32
# Target number of (class, fleet) pairs per block.
VISITS_PER_BLOCK = 8000

_BATCH_SIZE = 512
# 128-bit hash of a set of accounts, which avoids collecting the set into a single row.
_FINGERPRINT = "struct(bit_xor(xxhash64(1, user_id)), bit_xor(xxhash64(2, user_id)))"

register_pickle_by_value(__name__)


def roaming_groups(
    facts: DataFrame,
    max_private_sites: int = MAX_PRIVATE_SITES,
    block_visits: int = VISITS_PER_BLOCK,
) -> DataFrame:
    """Return each site's direct link count and its group, identified by the group's minimum site.

    ``max_private_sites`` and ``block_visits`` only tune partitioning and do not affect the result.
    """
    visits = materialize(_roaming_visits(facts, max_private_sites), "visits")
    classes = materialize(_fleet_classes(visits.filter("is_fleet")), "classes")
    class_fleets = materialize(
        visits.filter("is_fleet")
        .join(classes.filter("site = leader"), "site")
        .select("leader", "members", "fleets", "user_id"),
        "class-fleets",
    )
    links = materialize(
        _fleet_links(
            classes, class_fleets.filter("fleets >= 2"), block_visits
        ).unionByName(
            _private_links(visits.filter("NOT is_fleet"), classes, class_fleets)
        ),
        "links",
    )

    roots = connected_components(links.select("site", "other"))
    sites = (
        facts.selectExpr("site", "1 AS sessions", "0L AS linked_sites")
        .unionByName(links.selectExpr("site", "0 AS sessions", "linked_sites"))
        .groupBy("site")
        .agg(*aliased_exprs(sessions="sum(sessions)", linked_sites="sum(linked_sites)"))
        .join(roots.withColumnRenamed("node", "site"), "site", "left")
    )
    members = materialize(
        sites.selectExpr("*", "coalesce(root, site) AS group_site"), "members"
    )
    group_totals = members.groupBy("group_site").agg(
        *aliased_exprs(group_sites="count(*)", group_sessions="sum(sessions)")
    )
    return join_lookup(members, group_totals, ["group_site"], "site", lanes=4).select(
        "site", "group_site", "group_sites", "group_sessions", "linked_sites"
    )


def _roaming_visits(facts: DataFrame, max_private_sites: int) -> DataFrame:
    """Return distinct (account, site) pairs for accounts that charge at more than one site."""
    visits = facts.filter(HAS_USER_ID).select("user_id", "site").distinct()
    accounts = visits.groupBy("user_id").agg(
        *aliased_exprs(reach="count(*)", is_fleet=f"count(*) > {max_private_sites}")
    )
    return join_lookup(
        visits, accounts.filter("reach > 1"), ["user_id"], "site", lanes=4
    )


def _fleet_classes(fleet_visits: DataFrame) -> DataFrame:
    """Return the fleet count, class representative and class size for each site with fleets."""
    sites = fleet_visits.groupBy("site").agg(
        *aliased_exprs(fleet_set=_FINGERPRINT, fleets="count(*)")
    )
    classes = sites.groupBy("fleet_set").agg(
        *aliased_exprs(leader="min(site)", members="count(*)")
    )
    return join_lookup(sites, classes, ["fleet_set"], "site", lanes=4).drop("fleet_set")


def _fleet_links(
    classes: DataFrame, class_fleets: DataFrame, block_visits: int
) -> DataFrame:
    """Return edges connecting sites that share two or more fleets, with ``linked_sites`` counts."""
    num_blocks = max(math.ceil(class_fleets.count() / block_visits), 1)
    replicated = class_fleets.selectExpr(
        "*",
        f"pmod(xxhash64(leader), {num_blocks}) AS own",
        f"explode(sequence(0L, {num_blocks - 1}L)) AS partner",
    ).selectExpr("*", "least(own, partner) AS low", "greatest(own, partner) AS high")
    class_links = materialize(
        replicated.repartition(
            min(num_blocks**2, get_shuffle_partitions(replicated)), "low", "high"
        )
        .groupBy("low", "high")
        .applyInArrow(
            _count_shared_fleets, "site STRING, other STRING, linked_sites BIGINT"
        ),
        "class-links",
    )
    # Each class links to itself, so subtract one to exclude a site from its own link count.
    link_counts = class_links.groupBy(*aliased_exprs(leader="site")).agg(
        *aliased_exprs(linked_sites="sum(linked_sites) - 1")
    )
    return (
        join_lookup(classes, link_counts, ["leader"], "site", lanes=4)
        .selectExpr("site", "leader AS other", "linked_sites")
        .unionByName(class_links.selectExpr("site", "other", "0L AS linked_sites"))
    )


def _count_shared_fleets(visits: pa.Table) -> pa.Table:
    """Count shared fleets across a block pair and return each class's local root and link count."""
    leaders = visits["leader"].combine_chunks().dictionary_encode()
    fleets = visits["user_id"].combine_chunks().dictionary_encode()
    class_idx = leaders.indices.to_numpy()
    fleet_idx = fleets.indices.to_numpy()
    classes = visits.take(np.unique(class_idx, return_index=True)[1])
    block_ids = classes["own"].to_numpy()
    class_sizes = classes["members"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(block_ids == visits[side][0].as_py()) for side in ("low", "high")
    )
    shared_counts = np.zeros((len(low_idx), len(high_idx)), np.float32)
    for offset in range(0, len(fleets.dictionary), _BATCH_SIZE):
        in_batch = fleet_idx // _BATCH_SIZE == offset // _BATCH_SIZE
        has_fleet = np.zeros(
            (len(classes), fleet_idx[in_batch].max() - offset + 1), np.float32
        )
        has_fleet[class_idx[in_batch], fleet_idx[in_batch] - offset] = 1
        shared_counts += has_fleet[low_idx] @ has_fleet[high_idx].T
    src, dst = np.nonzero(shared_counts >= 2)
    link_counts = np.zeros(len(classes), np.int64)
    link_counts[high_idx] = np.bincount(dst, class_sizes[low_idx][src], len(high_idx))
    link_counts[low_idx] = np.bincount(src, class_sizes[high_idx][dst], len(low_idx))
    roots = leaders.dictionary.take(
        find_local_roots(len(classes), low_idx[src], high_idx[dst])
    )
    return pa.table(
        {"site": leaders.dictionary, "other": roots, "linked_sites": link_counts}
    )


def _private_links(
    visits: DataFrame, classes: DataFrame, class_fleets: DataFrame
) -> DataFrame:
    """Return bidirectional links that depend on private accounts (fewer than two shared fleets).

    Shared fleets are looked up from the site with fewer fleets.
    """
    pairs = (
        visits.join(visits.selectExpr("user_id", "site AS other"), "user_id")
        .filter("site < other")
        .groupBy("site", "other")
        .agg(*aliased_exprs(accounts="count(*)"))
    )
    for side in ("site", "other"):
        class_lookup = classes.selectExpr(
            f"site AS {side}", f"struct(fleets, leader) AS {side}_class"
        )
        pairs = pairs.join(class_lookup, side, "left")
    both_have_fleets = "site_class IS NOT NULL AND other_class IS NOT NULL"
    pairs = materialize(
        pairs.selectExpr(
            "site",
            "other",
            "accounts",
            f"if({both_have_fleets}, least(site_class, other_class).leader, site) AS leader",
            f"if({both_have_fleets}, greatest(site_class, other_class).leader, other) AS wider",
        ),
        "pairs",
    )
    fleet_lookup = class_fleets.selectExpr("leader AS wider", "user_id")
    shared_counts = (
        pairs.select("leader", "wider")
        .distinct()
        .join(class_fleets, "leader")
        .join(fleet_lookup, ["wider", "user_id"], "left_semi")
        .groupBy("leader", "wider")
        .agg(*aliased_exprs(shared="count(*)"))
    )
    return (
        join_lookup(
            pairs, shared_counts, ["leader", "wider"], "site, other", "left", lanes=4
        )
        .fillna(0, ["shared"])
        .filter("shared < 2 AND shared + accounts >= 2")
        .selectExpr(
            "stack(2, site, other, other, site) AS (site, other)", "1L AS linked_sites"
        )
    )
