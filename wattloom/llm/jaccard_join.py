"""An exact Jaccard self-join on word shingles: the grouped prefix join of Bouros, Ge and Mamoulis (2012).

With shingles sorted by ascending frequency, two sets can only be linked if their prefixes overlap.

1. Deduplicate identical sets, and prune those with too many unique shingles to reach the threshold.
2. Sort each remaining set by shingle frequency. Shingles unique to one set sort first and cannot match,
   so only their count is kept. Sets that are then identical, such as filled-in forms, become one node.
3. Group nodes by prefix and size, and apply the prefix, size and position filters to the groups.
4. Expand the remaining group pairs to node pairs, and compute their exact overlap.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    min_by,
    posexplode,
    reverse,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from wattloom.llm import linking
from wattloom.llm.linking import (
    SETS_PER_BLOCK,
    SIMILARITY_THRESHOLD,
    JaccardThreshold,
    intersection_sizes,
)
from wattloom.llm.shingles import SHINGLE_WORDS, shingle_sets
from wattloom.llm.tables import filter_by_doc_id, stored, tidy

_NO_COMPONENT = 0


def _prune_isolated_sets(
    docs: DataFrame, sets: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Drop sets that provably have no links.

    A set has no link if too many of its shingles occur in no other set. Checking only part of the hash range
    finds enough of these to prune most sets, at a fraction of the shuffle cost. The rest go on to the join.
    """
    # At most 1 - similarity of a linked set's shingles are unique to it. Sample over 1.5 times that fraction.
    sample_fraction = 1.5 * (1.05 - threshold.above / threshold.below)
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    sampled = shingle_sets(
        docs.select("text"),
        width,
        witnesses=lambda shingles: shingles[shingles <= max_hash],
    )
    unique_counts = (
        sampled.select("set_id", explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_holder"))
        .filter("set_id = last_holder")
        .groupBy("set_id")
        .agg(count("*").alias("n_private"))
    )
    max_overlap = expr("n_shingles - ifnull(n_private, 0)")
    linkable = sets.join(unique_counts, "set_id", "left").filter(
        max_overlap >= threshold.least_overlap(col("n_shingles"))
    )
    return stored(linkable.drop("n_private", "n_shingles"))


def _build_prefixes(shingled: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each set's shared ``shingles`` (rarest first), their ``prefix``, its ``node`` and its ``home`` bucket.

    The bucket key is the smallest id of any set containing a prefix shingle, so near duplicates usually share it.
    """
    exploded = shingled.select(
        "set_id", "n_shingles", explode("shingles").alias("shingle")
    )
    frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("first_holder")
    )
    ranked = (
        exploded.join(stored(frequencies.filter("holders > 1")), "shingle")
        .groupBy("set_id", "n_shingles")
        .agg(
            sort_array(
                collect_list(struct("holders", "shingle", "first_holder"))
            ).alias("shared")
        )
    )
    prefix_length = (
        F.size("shared") - threshold.least_overlap(col("n_shingles")) + 1
    ).cast("int")
    return ranked.filter(prefix_length > 0).select(
        "set_id",
        "n_shingles",
        xxhash64("n_shingles", "shared.shingle").alias("node"),
        col("shared.shingle").alias("shingles"),
        F.slice("shared.shingle", 1, prefix_length).alias("prefix"),
        array_min(F.slice("shared.first_holder", 1, prefix_length)).alias("home"),
    )


def _find_candidate_blocks(nodes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each group's candidate blocks: its own, and those that pass the prefix and position filters.

    Blocks in the same component (``family``) are already known to be connected, so they are not compared.
    """
    group_key = ["family", "block", "group"]
    is_unassigned = col("family") == _NO_COMPONENT
    groups = nodes.select(*group_key, "n_shingles", "prefix").dropDuplicates(group_key)
    size = col("n_shingles")
    remaining = threshold.least_overlap(size) + col("following")
    entries = groups.select(
        *group_key, size, posexplode(reverse("prefix")).alias("following", "shingle")
    )
    entries = entries.withColumn(
        "largest_partner", threshold.largest_partner(remaining, size)
    )
    index = entries.groupBy(
        "shingle", col("family").alias("hosts"), col("block").alias("visits")
    ).agg(
        F.min(size).alias("smallest_there"),
        F.max("largest_partner").alias("largest_welcome"),
    )
    index = stored(index)
    # Join on other components before expanding to their blocks, so no row pairs two blocks of the same component.
    components = index.select("shingle", "hosts").distinct()
    cross_component = (
        entries.filter(~is_unassigned)
        .join(components, "shingle")
        .filter("family <> hosts")
        .join(index, components.columns)
    )
    matches = (
        entries.filter(is_unassigned)
        .join(index, "shingle")
        .unionByName(cross_component)
    )
    is_candidate = "block <> visits AND smallest_there <= largest_partner AND n_shingles <= largest_welcome"
    cross_block = matches.filter(is_candidate).select("block", "group", "visits")
    return stored(
        cross_block.union(
            nodes.filter(is_unassigned).select("block", "group", "block")
        ).distinct()
    )


def _group_candidates(
    left: pa.Table, right: pa.Table, threshold: JaccardThreshold
) -> np.ndarray:
    """Filter the group pairs between two blocks, and expand the result to a mask of candidate node pairs."""
    (left, left_group_idx), (right, right_group_idx) = map(_group_nodes, (left, right))

    def extract_pairwise(getter) -> tuple[np.ndarray, np.ndarray]:
        return getter(left).to_numpy().astype(np.int64)[:, None], getter(
            right
        ).to_numpy().astype(np.int64)

    left_len, right_len = extract_pairwise(
        lambda groups: pc.list_value_length(groups["shingles"])
    )
    left_prefix_len, right_prefix_len = extract_pairwise(
        lambda groups: pc.list_value_length(groups["prefix"])
    )
    prefix_overlap = intersection_sizes(left["prefix"], right["prefix"])
    # Any further matches come after the prefix that ends first in the global order.
    max_overlap = np.minimum(
        prefix_overlap
        + np.maximum(left_len - left_prefix_len, right_len - right_prefix_len),
        np.minimum(left_len, right_len),
    )
    is_candidate = (prefix_overlap > 0) & threshold.is_met(
        max_overlap, *extract_pairwise(lambda groups: groups["n_shingles"])
    )
    return is_candidate[left_group_idx][:, right_group_idx]


def _group_nodes(nodes: pa.Table) -> tuple[pa.Table, np.ndarray]:
    _, first_idx, group_idx = np.unique(
        nodes["group"].to_numpy(), return_index=True, return_inverse=True
    )
    return nodes.take(first_idx), group_idx


def _assign_component_blocks(
    nodes: DataFrame, components: DataFrame, block_sets: int
) -> DataFrame:
    """Assign blocks by component for nodes that have one, and by original bucket for the rest."""
    bucket_columns = {
        "home": coalesce("root", "home"),
        "family": coalesce("root", lit(_NO_COMPONENT)),
    }
    nodes = (
        nodes.join(components.select("node", "root"), "node", "left")
        .withColumns(bucket_columns)
        .drop("root")
    )
    return linking.assign_blocks(nodes, linking.find_skewed_buckets(nodes, block_sets))


def _find_linked_sets(
    prefixes: DataFrame, threshold: JaccardThreshold, block_sets: int, count_links: bool
) -> DataFrame:
    """Return ``set_id``, ``root`` and ``n_links`` for each linked set. ``n_links`` is exact only with ``count_links``."""
    node_aggs = [
        first(name).alias(name) for name in ("n_shingles", "shingles", "prefix", "home")
    ]
    nodes = prefixes.groupBy("node").agg(F.sum("copies").alias("copies"), *node_aggs)
    nodes = nodes.withColumn("group", xxhash64("n_shingles", "prefix"))
    candidate_filter = partial(_group_candidates, threshold=threshold)
    skewed_buckets = linking.find_skewed_buckets(nodes, block_sets)
    components = (
        None
        if count_links
        else linking.link_adjacent_blocks(
            nodes, skewed_buckets, candidate_filter, threshold
        )
    )
    if components is None:
        nodes = linking.assign_blocks(nodes, skewed_buckets).withColumn(
            "family", lit(_NO_COMPONENT)
        )
    else:
        nodes = _assign_component_blocks(nodes, components, block_sets)
    replicated_nodes = nodes.join(
        _find_candidate_blocks(nodes, threshold), ["block", "group"]
    )
    links = linking.verified_links(
        replicated_nodes, candidate_filter, threshold, components
    )

    # Sets in the same node overlap in exactly that node's shared shingles.
    intra_node_docs = when(
        threshold.is_met(F.size("shingles").cast("long"), *[col("n_shingles")] * 2),
        col("copies"),
    )
    node_links = stored(
        nodes.select("node", intra_node_docs.alias("within")).join(
            links, "node", "left"
        )
    )
    n_links = "ifnull(n_links, 0) + ifnull(within - copies, 0) AS n_links"
    linked_sets = prefixes.join(node_links, "node").selectExpr(
        "set_id", "ifnull(root, node) AS root", n_links
    )
    return linked_sets.filter("n_links > 0")


@tidy
def jaccard_components(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    block_sets: int = SETS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have at least this Jaccard ``similarity``, and label the connected components.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component),
    ``n_links`` (the number of other rows linked to it), ``set_id`` and ``is_first`` (whether it represents its component).

    Null and blank texts have no links. Every row counts as a document, so repeated rows are duplicates of each
    other. A null id labels a component only if it has no non-null id. Other columns are ignored, and empty input
    gives an empty result. ``block_sets`` bounds memory per task and never changes the result.

    Counting links is quadratic in the size of a near-duplicate cluster. With ``count_links=False`` the components
    are the same, ``n_links`` is omitted, and such a cluster takes linear time.
    """
    threshold = JaccardThreshold.of(similarity)
    members = stored(shingle_sets(docs.select("doc_id", "text"), width))
    sets = linking.distinct_sets(members)
    linkable = _prune_isolated_sets(docs, sets, width, threshold)
    prefixes = _build_prefixes(
        stored(linking.fetch_shingles(docs, linkable, width)), threshold
    )
    prefixes = stored(prefixes.join(linkable.select("set_id", "copies"), "set_id"))
    labels = linking.label_members(
        members, sets, _find_linked_sets(prefixes, threshold, block_sets, count_links)
    )
    return labels if count_links else labels.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``jaccard_components``, with all its columns.

    Rows without words are always kept. Ties on the smallest id are broken by a hash of the row.
    """
    labels = jaccard_components(docs, similarity, width, count_links=False)
    id_stats = labels.groupBy("doc_id").agg(
        count("*").alias("n_rows"), bool_or("is_first").alias("stays")
    )
    deduplicated = filter_by_doc_id(
        docs, id_stats.filter("n_rows > 1 OR NOT stays"), "left_anti"
    )
    tied_ids = id_stats.filter("n_rows > 1 AND stays")
    if tied_ids.isEmpty():
        return deduplicated

    tied_rows = filter_by_doc_id(docs, tied_ids, "left_semi").select(
        "doc_id", "text", struct("*").alias("row")
    )
    key = struct("doc_id", "set_id").alias("key")
    tied_rows = stored(shingle_sets(tied_rows, width).select(key, "n_shingles", "row"))
    representatives = (
        tied_rows.join(
            labels.filter("is_first AND n_shingles > 0").select(key), "key", "left_semi"
        )
        .groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return deduplicated.union(representatives.select("row.*")).union(
        tied_rows.filter("n_shingles = 0").select("row.*")
    )
