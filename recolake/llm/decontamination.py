"""Detect benchmark contamination with a MinHash containment search on word shingles.

A short item in a long document has a tiny Jaccard similarity, so the metric is containment: the
fraction of the item's distinct shingles found in the document. An item's sketch is its k smallest
shingle hashes. Items are bucketed by size, and each bucket's k exceeds the number of missing
shingles allowed for its largest item. A document of any length that contains an item therefore
matches a sketch hash, so there are no false negatives. Candidates are verified on the shingle text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from recolake.errors import InvalidSettingsError
from recolake.llm.corpus import (
    document_key,
    repartition_if_small,
    evaluate_once,
    text_or_empty,
    exclude_documents,
)
from recolake.llm.terms import TERM_SEPARATOR_PATTERN
from recolake.operators.joins import broadcast_if_small, join_lookup
from recolake.sources.scratch import materialize, write_scratch

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per `doc` and benchmark `item_id` it contains, with the `containment`.

    Case and punctuation are ignored. A text shorter than `shingle_words` forms a single shingle,
    so such an item only matches documents consisting of exactly those words. A text with no words
    never matches. Duplicate rows count once.
    """
    if not 0 < min_containment <= 1:
        raise InvalidSettingsError("The containment must be above 0 and at most 1.")
    item_key = struct("item_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "item"
    )
    item_shingles = benchmark.select(
        item_key, _distinct_shingles(shingle_words).alias("shingles")
    ).distinct()
    items = (
        materialize(item_shingles)
        .withColumn("size", F.size("shingles"))
        .where("size > 0")
    )
    texts = repartition_if_small(docs.select(document_key(), "text"))
    candidates = materialize(
        _find_candidate_pairs(texts, items, min_containment, shingle_words)
    )

    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("doc")), "doc", "left_semi"
    )
    matched_shingles = join_lookup(
        candidate_docs.select(
            "doc", explode(_distinct_shingles(shingle_words)).alias("shingle")
        ),
        items.select("item", "size", posexplode("shingles").alias("place", "shingle")),
        "shingle",
    )
    return (
        matched_shingles.join(
            broadcast_if_small(candidates), ["doc", "item"], "left_semi"
        )
        .groupBy("doc", "item", "size")
        .agg((count_distinct("place") / col("size")).alias("containment"))
        .where(col("containment") >= min_containment)
        .select("doc", "item.item_id", "containment")
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and the maximum `containment` (or 0) per row."""
    leaks_by_doc = leaks.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select(document_key())
        .join(leaks_by_doc, "doc", "left")
        .select(
            "doc.doc_id",
            col("containment").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents that appear in `leaks`."""
    return exclude_documents(docs, materialize(leaks))


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """Return the (`doc`, `item`) pairs where the document matches enough of the item's sketch."""

    def max_missing_shingles(size: Column) -> Column:
        return floor(size * (1 - min_containment) + 1e-9).cast("int")

    bucket_max_size = F.pow(2, ceil(log2("size")))
    sketch_size = least(max_missing_shingles(bucket_max_size) + 1, col("size"))
    hashes = transform("shingles", lambda shingle: xxhash64(shingle))
    sketches = write_scratch(
        items.select(
            "item",
            (sketch_size - max_missing_shingles(col("size"))).alias("needed"),
            posexplode(F.slice(sort_array(hashes), 1, sketch_size)).alias(
                "place", "hash"
            ),
        ),
        ceiling=F.max("hash"),
    )
    doc_hashes = texts.select(
        "doc", explode(_map_shingles(shingle_words, xxhash64)).alias("hash")
    )
    hashes_in_range = doc_hashes.where(col("hash") <= lit(sketches.metrics["ceiling"]))
    return (
        join_lookup(hashes_in_range, sketches.frame, "hash")
        .groupBy("doc", "item", "needed")
        .agg(count_distinct("place").alias("found"))
        .where(col("found") >= col("needed"))
        .select("doc", "item")
    )


def _distinct_shingles(shingle_words: int) -> Column:
    return array_distinct(_map_shingles(shingle_words, lambda shingle: shingle))


def _map_shingles(shingle_words: int, func) -> Column:
    """Apply `func` to each shingle of the text, passed as a string of space-separated words."""

    def build_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - shingle_words + 1, lit(1)))
        shingles = transform(
            starts,
            lambda start: func(concat_ws(" ", F.slice(words, start, shingle_words))),
        )
        return when(F.size(words) > 0, shingles)

    return evaluate_once(
        array_remove(split(lower(text_or_empty()), TERM_SEPARATOR_PATTERN), ""),
        build_shingles,
    )
