"""Link pseudonyms that share record ids, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from wardlake.functions.basics import is_non_empty, zero_if_null
from wardlake.operators.joins import Lookup, salted_join, union_all
from wardlake.schemas import SUBJECT_COLUMN
from wardlake.sources.scratch import ScratchDir

# A record with more subjects than this is hot: its links are counted in aggregate, avoiding a pairwise self-join.
HOT_RECORD_THRESHOLD = 8


def find_linked_groups(
    *sources: DataFrame, hot_threshold: int = HOT_RECORD_THRESHOLD
) -> DataFrame:
    """Find the connected components of subjects that share record ids, directly or transitively.

    Return one row per linked subject with its group id (the minimum subject in the group), the group size, and
    the exact number of subjects it shares a record with.
    """
    scratch = ScratchDir.for_session(sources[0].sparkSession)
    records = union_all(
        df.select("record_id", col(SUBJECT_COLUMN).alias("subject")) for df in sources
    )
    members = _members_of_shared_records(
        records.filter(is_non_empty("record_id") & col("subject").isNotNull()), scratch
    )

    # Linking each member to the record's minimum subject yields the same components as linking every pair.
    stars = _contract_to_stars(
        members.filter("subject != least").selectExpr(
            "subject AS high", "least AS low"
        ),
        scratch,
    )
    sizes = stars.groupBy("low").agg((count("*") + 1).alias("group_size"))
    groups = union_all(
        [salted_join(stars, sizes, "low"), sizes.withColumn("high", col("low"))]
    )
    return groups.join(
        _link_counts(members, hot_threshold), col("high") == col("subject")
    ).select(
        col("subject").alias(SUBJECT_COLUMN),
        col("low").alias("group_id"),
        "group_size",
        "n_links",
    )


def _members_of_shared_records(records: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the distinct subjects of each multi-subject record, with its subject count and minimum subject."""
    bounds = records.groupBy("record_id").agg(
        F.min("subject").alias("least"), F.max("subject").alias("greatest")
    )
    shared_records = Lookup(
        scratch.table(bounds.filter("least != greatest").drop("greatest")), "record_id"
    )
    members = shared_records.join(records, "inner").distinct()
    sizes = members.groupBy("record_id", "least").agg(count("*").alias("size"))
    return scratch.table(salted_join(members, sizes, ["record_id", "least"]))


def _contract_to_stars(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Rewrite (high, low) edges until every subject points directly to the minimum subject of its component.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration shortens paths by a factor.
    """
    while not _is_forest_of_stars(edges):
        min_neighbors = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        edges = (
            salted_join(edges, min_neighbors, "low")
            .select("high", coalesce("lowest", "low").alias("low"))
            .distinct()
        )

        min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = salted_join(edges, min_neighbors, "high").select(
            new_high.alias("high"), col("lowest").alias("low")
        )
        edges = scratch.table(edges.distinct())
    return edges


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.unpivot([], ["high", "low"], "end", "subject")
    nodes = endpoints.groupBy("subject").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("leaf")
    )
    return nodes.filter("leaf AND degree > 1").isEmpty()


def _link_counts(members: DataFrame, hot_threshold: int) -> DataFrame:
    """Count each subject's distinct neighbors, i.e. the other subjects it shares a record with."""
    regular_df = members.filter(col("size") <= hot_threshold)
    hot_df = members.filter(col("size") > hot_threshold)
    pairs = regular_df.select("record_id", "subject").join(
        _as_partners(regular_df, "record_id"), "record_id"
    )
    pairs = pairs.filter("subject != partner").select("subject", "partner").distinct()
    if hot_df.isEmpty():
        return pairs.groupBy("subject").agg(count("*").alias("n_links"))

    # Subjects with the same set of hot records (a profile, keyed by a 128-bit digest) share those neighbors, so each
    # profile is computed once. Its largest record (the anchor) is counted by size without enumerating its members.
    digest = struct(
        *(
            bit_xor(xxhash64(lit(seed), "record_id")).alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )
    profiles = hot_df.groupBy("subject").agg(
        digest.alias("profile"),
        max_by("record_id", struct("size", "record_id")).alias("anchor"),
        F.max("size").alias("anchor_size"),
    )

    def exclude_anchor_members(candidates: DataFrame) -> DataFrame:
        return salted_join(
            candidates,
            _as_partners(hot_df, "anchor"),
            ["anchor", "partner"],
            "left_anti",
        )

    non_anchor_records = salted_join(hot_df, profiles, "subject").filter(
        "record_id != anchor"
    )
    non_anchor_records = non_anchor_records.select(
        "profile", "anchor", "record_id"
    ).distinct()
    candidate_links = salted_join(
        _as_partners(hot_df, "record_id"), non_anchor_records, "record_id", "inner"
    )
    extra_links = exclude_anchor_members(
        candidate_links.drop("record_id").distinct()
    ).drop("anchor")

    hot_counts = salted_join(
        profiles, extra_links.groupBy("profile").count(), "profile"
    )
    hot_counts = hot_counts.select(
        "subject", (col("anchor_size") - 1 + zero_if_null("count")).alias("n")
    )
    uncounted = exclude_anchor_members(salted_join(pairs, profiles, "subject"))
    uncounted = salted_join(
        uncounted, extra_links, ["profile", "partner"], "left_anti"
    ).selectExpr("subject", "1L AS n")
    return (
        hot_counts.union(uncounted).groupBy("subject").agg(F.sum("n").alias("n_links"))
    )


def _as_partners(members: DataFrame, record_column: str) -> DataFrame:
    return members.select(
        col("record_id").alias(record_column), col("subject").alias("partner")
    )
