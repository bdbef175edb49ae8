"""Detection of short benchmark items in long documents using size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of the item's shingles found in the document. As in LSH
Ensemble (Zhu, Nargesian, Pu and Miller 2016), the Jaccard similarity implied by a given containment decreases with
document size and increases with item size, so no single signature length suits all pairs. Both sides are partitioned by
size, and each pair of partitions is compared at the sketch depth required for its worst case.

Signatures are bottom-k MinHash sketches (Broder 1997), which cost one hash per shingle regardless of their length.
Candidate generation relies on the smallest hash that a pair shares:

* If up to m of an item's shingles may be missing, that hash is always among the item's m + 1 smallest.
* If the pair shares at least o shingles and the document has at most u, the hash is outside the document's k smallest
  with probability at most (1 - k / u) ** o. The depth k is chosen so that this bound equals ``miss_rate``.

Every candidate is then verified against the actual shingles, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tallygrove.llm.tables import (
    DOCUMENT_KEY,
    document_sort_key,
    join_on_document_key,
    join_aggregate,
    select_with_document_key,
)
from tallygrove.operators.joins import LookupTable, lookup_join
from tallygrove.storage import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Ratio between the upper bounds of consecutive size partitions.
_PARTITION_RATIO = 1.1

# Shingles found in more items than this are boilerplate, used in an item's sketch only after all its other shingles.
_COMMON_SHINGLE_ITEM_THRESHOLD = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return each document and ``item_id`` pair whose ``containment`` is at least ``threshold``.

    Containment is ``n_shared / n_item_shingles``. Words are lowercased runs of letters and digits, and shingles are
    ``width`` consecutive words.

    A text with fewer words forms a single shingle, so such an item matches only a document of exactly those words.
    Null texts and texts without words match nothing. Long texts are not truncated. IDs may be null or duplicated on
    either side; rows with the same ID and text are reported once. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    item_shingles = materialize(_build_item_shingles(benchmark, threshold, width))
    index = LookupTable(_build_item_sketches(item_shingles, miss_rate), ["minhash"])
    max_depth_fraction = index.table.agg(F.max("depth_share")).first()[0] or 0.0

    texts = docs.select("doc_id", "text")
    collisions = index.join(_build_document_sketches(texts, width, max_depth_fraction))
    within_depth = col("rank") < ceil(col("most_shingles") * col("depth_share"))
    candidates = materialize(
        collisions.filter(within_depth).select(*DOCUMENT_KEY, "item").distinct()
    )
    return _count_shared_shingles(candidates, texts, item_shingles, width)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all columns unchanged."""
    contaminated = (
        find_contamination(docs, benchmark, threshold, width)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return join_on_document_key(docs, contaminated, "left_anti")


def _build_item_shingles(
    benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return one row per ``item`` and distinct ``shingle``, with the item's size and the overlap required to match."""
    item = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    shingle_sets = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(item, _distinct_shingles(width, _join_words).alias("shingles"))
    )
    return shingle_sets.select(
        "item",
        F.size("shingles").cast("bigint").alias("n_item_shingles"),
        ceil(F.size("shingles") * lit(threshold).cast("decimal(10, 9)"))
        .cast("bigint")
        .alias("n_needed"),
        explode("shingles").alias("shingle"),
    )


def _build_item_sketches(item_shingles: DataFrame, miss_rate: float) -> DataFrame:
    """Return one row per ``item`` and ``minhash``, with the fraction of document hashes its size partition requires."""
    common_shingles = (
        item_shingles.groupBy("shingle")
        .agg(count("*").alias("n_items"))
        .filter(col("n_items") > _COMMON_SHINGLE_ITEM_THRESHOLD)
    )
    hashed = join_aggregate(
        item_shingles, common_shingles, "shingle", "left"
    ).withColumn("minhash", xxhash64(split("shingle", " ")))
    item_window = Window.partitionBy("item")
    min_overlap = greatest(col("n_needed") - count("n_items").over(item_window), lit(1))
    ranked = hashed.withColumns(
        {
            "place": row_number().over(
                item_window.orderBy(asc_nulls_first("n_items"), "minhash")
            ),
            "depth_share": 1
            - F.pow(lit(miss_rate), 1 / _partition_bound(min_overlap, floor)),
        }
    )
    return ranked.filter("place <= n_item_shingles - n_needed + 1").select(
        "minhash", "item", "depth_share"
    )


def _build_document_sketches(
    texts: DataFrame, width: int, depth_fraction: float
) -> DataFrame:
    """Return one row per document and ``minhash``, with a zero-based ``rank`` and the size partition's upper bound."""
    hash_sets = select_with_document_key(
        texts, sort_array(_distinct_shingles(width, xxhash64)).alias("hashes")
    )
    # Keep the bound non-nullable, or Spark adds a separate null filter and shingles every text twice.
    with_size_bound = hash_sets.withColumn(
        "most_shingles", coalesce(_partition_bound(F.size("hashes"), ceil), lit(0.0))
    )
    sketch = F.slice(
        "hashes", 1, ceil(col("most_shingles") * depth_fraction).cast("int")
    )
    return with_size_bound.select(
        *DOCUMENT_KEY, "most_shingles", posexplode(sketch).alias("rank", "minhash")
    )


def _count_shared_shingles(
    candidates: DataFrame, texts: DataFrame, item_shingles: DataFrame, width: int
) -> DataFrame:
    """Count shared shingles per candidate pair and return the pairs that meet the required overlap.

    Each document is shingled once, regardless of how many candidate items it has.
    """
    document = document_sort_key().alias("document")
    candidate_docs = join_on_document_key(
        texts, candidates.select(*DOCUMENT_KEY).distinct(), "left_semi"
    )
    shingle_sets = select_with_document_key(
        candidate_docs, _distinct_shingles(width, _join_words).alias("shingles")
    )
    doc_shingles = shingle_sets.select(
        document, explode_outer("shingles").alias("shingle")
    )
    matched_doc_shingles = lookup_join(
        doc_shingles,
        item_shingles.select("shingle").distinct(),
        ["shingle"],
        "left_semi",
    )
    candidate_item_shingles = candidates.select(document, "item").join(
        item_shingles, "item"
    )
    shared_shingles = candidate_item_shingles.join(
        matched_doc_shingles, ["document", "shingle"], "left_semi"
    )
    overlap_counts = shared_shingles.groupBy(
        "document", "item", "n_item_shingles", "n_needed"
    ).agg(count("*").alias("n_shared"))
    return overlap_counts.filter("n_shared >= n_needed").selectExpr(
        "document.doc_id",
        "document.text_hash",
        "item.item_id",
        "n_shared",
        "n_item_shingles",
        "n_shared / n_item_shingles AS containment",
    )


def _partition_bound(size: Column, round_fn: Callable[[Column], Column]) -> Column:
    """Return the lower (``F.floor``) or upper (``F.ceil``) bound of the size partition containing ``size``."""
    return F.pow(lit(_PARTITION_RATIO), round_fn(log(_PARTITION_RATIO, size)))


def _distinct_shingles(width: int, encode: Callable[[Column], Column]) -> Column:
    """Return the distinct shingles of ``text``, applying ``encode`` to each shingle's array of words."""

    def build_shingles(words: Column) -> Column:
        n_shingles = greatest(F.size(words) - (width - 1), lit(1))
        return transform(
            F.slice(words, 1, n_shingles),
            lambda _, start: encode(F.slice(words, start + 1, width)),
        )

    # Bind the words to a lambda argument so tokenization runs once per text rather than once per shingle.
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    return array_distinct(flatten(transform(array(words), build_shingles)))


def _join_words(words: Column) -> Column:
    return array_join(words, " ")
