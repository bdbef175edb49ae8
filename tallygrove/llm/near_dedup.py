"""Near-duplicate document clustering using MinHash with tensored LSH banding and exact verification.

Documents with identical shingle sets are first collapsed into one *node*. Nodes that share an LSH bucket are
candidates. A bucket may hold a third of the corpus, so its pairs are resolved in three steps rather than enumerated:

1. Compare each node with one *leader* from its buckets. This clusters most duplicates in linear time.
2. Skip buckets whose nodes are now all in one group. In the rest, prune nodes that share too few shingles with other
   groups to reach the threshold. This filters out documents that only share a passage.
3. Compare the remaining nodes across groups, in tiles of bounded size that return only the links that merge groups.

No step discards a link that would change the clustering. Only the last step is quadratic, in the number of documents
that nearly match a group but have not been merged into it.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from tallygrove.llm.batches import map_texts
from tallygrove.llm.minhash import TensoredMinHash, compute_shingle_hashes
from tallygrove.llm.tables import (
    DOCUMENT_KEY,
    document_sort_key,
    join_on_document_key,
    join_aggregate,
    select_with_document_key,
    unpack_row,
    pack_row,
)
from tallygrove.llm.tiles import is_similar, find_cross_group_links
from tallygrove.operators.components import connected_components
from tallygrove.storage import materialize, stage_to_parquet

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, halves array<bigint>"


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, miss_rate: float = 1e-5
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` and whether it ``is_first`` in its component.

    Documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``. The
    false negative rate is at most ``miss_rate`` at the threshold, and much lower for more similar pairs. Clusters are
    the connected components of these links, and ``component_id`` is the smallest ``doc_id`` in each.

    A text with fewer than ``width`` words has one shingle. Null texts and texts without words have none and are never
    linked. Long texts are not truncated. Null IDs sort last, and ties are broken by text hash. Rows with the same ID
    and text each get the same result. Other columns are ignored, and empty input returns an empty result.
    """
    compute_sketch = partial(
        _sketch,
        minhash=TensoredMinHash.for_threshold(threshold, miss_rate),
        width=width,
    )
    texts = docs.select("doc_id", "text")
    sketches = stage_to_parquet(
        map_texts(
            select_with_document_key(texts, "text"), compute_sketch, _SKETCH_SCHEMA
        ),
        "sketches",
    )
    nodes = stage_to_parquet(_deduplicate_shingle_sets(sketches), "distinct-sets")
    groups = _cluster_nodes(nodes, texts, Fraction(str(threshold)), width)

    grouped = nodes.join(groups, "node", "left").select(
        "digest", "first", coalesce("group", "node").alias("group")
    )
    grouped = materialize(grouped)
    first_docs = join_aggregate(
        grouped.drop("first"),
        grouped.groupBy("group").agg(F.min("first").alias("first")),
        "group",
    )
    first_doc_key = coalesce("first", document_sort_key())
    return sketches.join(first_docs, "digest", "left").select(
        *DOCUMENT_KEY,
        "n_shingles",
        first_doc_key["doc_id"].alias("component_id"),
        (first_doc_key == document_sort_key()).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the first document of each :func:`cluster_near_duplicates` component, leaving all columns unchanged.

    If several rows share that document's ID and text, keep the one whose string representation sorts first.
    """
    doc_counts = (
        cluster_near_duplicates(docs, threshold, width)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    duplicates = materialize(doc_counts.filter("NOT is_first OR count > 1"))
    unique_docs = join_on_document_key(
        docs, duplicates.select(*DOCUMENT_KEY), "left_anti"
    )
    tied_keys = duplicates.filter("is_first").select(*DOCUMENT_KEY)
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = select_with_document_key(
        join_on_document_key(docs, tied_keys, "left_semi"), pack_row()
    )
    deduplicated_rows = tied_rows.groupBy(*DOCUMENT_KEY).agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_docs.union(unpack_row(deduplicated_rows))


def _sketch(text: bytes, minhash: TensoredMinHash, width: int) -> tuple:
    shingles = compute_shingle_hashes(text, width)
    return (
        len(shingles),
        xxhash.xxh3_128_digest(shingles.tobytes()),
        minhash.half_keys(shingles),
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a ``node`` ID and its ``first`` document."""
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "halves")
        .agg(F.min(document_sort_key()).alias("first"))
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Assign a ``group`` to every ``node`` that may share a bucket. Each group uses the ID of one of its nodes."""
    candidates = materialize(_with_shared_halves(nodes))
    candidate_keys = nodes.join(candidates, "node", "left_semi").select(
        "first.doc_id", "first.text_hash", "node"
    )
    candidate_texts = (
        join_on_document_key(texts, candidate_keys, "inner")
        .select("node", "text")
        .distinct()
    )
    shingle_sets = stage_to_parquet(
        map_texts(
            candidate_texts,
            lambda text: (compute_shingle_hashes(text, width),),
            "shingles array<bigint>",
        ),
        "sets",
    )

    singleton_groups = candidates.withColumn("group", col("node"))
    grouped = materialize(
        _merge_linked_groups(
            singleton_groups,
            _verify_pairs(
                _pair_with_bucket_leaders(candidates), shingle_sets, threshold
            ),
        )
    )
    unresolved_nodes = materialize(
        _filter_by_shingle_overlap(
            _filter_cross_group_candidates(grouped), shingle_sets, threshold
        )
    )
    if not unresolved_nodes.isEmpty():
        nodes_to_compare = (
            _with_neighbourhoods(unresolved_nodes)
            .drop("halves")
            .join(nodes.select("node", "halves"), "node")
        )
        grouped = _merge_linked_groups(
            grouped, find_cross_group_links(nodes_to_compare, shingle_sets, threshold)
        )
    return grouped.select("node", "group")


def _with_shared_halves(nodes: DataFrame) -> DataFrame:
    """Return nodes with at least two shared half keys, as ``halves``. Unique half keys cannot form a shared bucket.

    ``centrality`` is the sum of the node counts of these half keys, and is highest for the original among duplicates.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_half_keys = join_aggregate(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), "half"
    )
    agg_exprs = [
        sort_array(collect_list("half")).alias("halves"),
        F.sum("count").alias("centrality"),
    ]
    return shared_half_keys.groupBy("node").agg(*agg_exprs).filter(size("halves") >= 2)


def _assign_lsh_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    """Return one row per node and LSH table, where ``bucket`` is the hash of a pair of the node's half keys."""
    half_keys = nodes.select(
        "node", *columns, "halves", posexplode("halves").alias("index", "one")
    )
    pairs = half_keys.withColumn(
        "other", explode(F.slice("halves", col("index") + 2, size("halves")))
    )
    return pairs.select("node", *columns, xxhash64("one", "other").alias("bucket"))


def _pair_with_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each node ``a`` with its most frequent bucket leader ``b``. A bucket's leader is its most central node."""
    members = _assign_lsh_buckets(nodes, "centrality")
    # Add a hash-based fraction to break ties consistently across buckets.
    leader_score = col("centrality") + pmod(xxhash64("node"), lit(2**16)) / 2**16
    buckets = members.groupBy("bucket").agg(
        max_by("node", leader_score).alias("b"), count("*").alias("size")
    )
    leader_pairs = join_aggregate(
        members, buckets.filter("size > 1").drop("size"), "bucket"
    ).filter("node <> b")
    pair_counts = leader_pairs.groupBy(col("node").alias("a"), "b").count()
    return pair_counts.groupBy("a").agg(max_by("b", "count").alias("b"))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose Jaccard similarity is at least ``threshold``.

    The result is materialized so the next aggregation does not stop Spark from splitting a leader's skewed partition.
    """
    pairs_with_shingles = pairs.join(shingle_sets.toDF("a", "of_a"), "a").join(
        shingle_sets.toDF("b", "of_b"), "b"
    )
    n_common = size(array_intersect("of_a", "of_b")).cast("bigint")
    meets_threshold = is_similar(
        n_common, size("of_a").cast("bigint") + size("of_b"), threshold
    )
    return materialize(pairs_with_shingles.filter(meets_threshold).select("a", "b"))


def _merge_linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign the same ``group`` to all nodes whose groups are connected by links from ``a`` to ``b``."""
    components = connected_components(links, "a", "b").withColumnRenamed(
        "node", "group"
    )
    return (
        nodes.join(components, "group", "left")
        .withColumn("group", coalesce("component", "group"))
        .drop("component")
    )


def _filter_cross_group_candidates(nodes: DataFrame) -> DataFrame:
    """Keep the nodes that share a bucket with a node from another group."""
    members = _assign_lsh_buckets(nodes, "group")
    cross_group_members = join_aggregate(
        members, _find_cross_group_values(members, "bucket"), "bucket"
    )
    return materialize(
        nodes.join(cross_group_members.select("node").distinct(), "node")
    )


def _filter_by_shingle_overlap(
    nodes: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep nodes whose fraction of shingles found in other groups is at least ``threshold``, and add ``n_shingles``."""
    members = shingle_sets.join(nodes.select("node", "group"), "node")
    shingles = members.select(
        "node",
        "group",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("s"),
    )
    overlap_counts = (
        join_aggregate(shingles, _find_cross_group_values(shingles, "s"), "s")
        .groupBy("node", "n_shingles")
        .count()
    )
    meets_threshold = (
        col("count") * threshold.denominator
        >= col("n_shingles").cast("bigint") * threshold.numerator
    )
    return nodes.join(overlap_counts.filter(meets_threshold).drop("count"), "node")


def _find_cross_group_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in multiple groups, each with its smallest group ID as ``hub``."""
    group_bounds = df.groupBy(column).agg(
        F.min("group").alias("hub"), F.max("group").alias("last")
    )
    return group_bounds.filter("hub <> last").drop("last")


def _with_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Add ``neighbourhood``, the connected component of groups linked by shared buckets, and drop isolated groups."""
    members = _assign_lsh_buckets(nodes, "group")
    group_links = join_aggregate(
        members, _find_cross_group_values(members, "bucket"), "bucket"
    )
    return nodes.join(
        connected_components(group_links, "group", "hub").toDF(
            "group", "neighbourhood"
        ),
        "group",
    )
