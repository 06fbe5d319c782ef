"""Build a trigram index and compile regular expressions into Boolean trigram queries.

A text can match a regex only if its trigrams satisfy the query. Both the index and the query are
lowercased, and queries use only ASCII trigrams, so the prefilter is valid for both case-sensitive
and case-insensitive patterns.
"""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    lower,
    sequence,
    size,
    substring,
    transform,
    when,
)

from recolake.llm.corpus import (
    document_key,
    repartition_if_small,
    evaluate_once,
    text_or_empty,
)

# A subexpression that matches more strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 12
# Texts are split into overlapping slices of this many trigrams before they are exploded.
SLICE_TRIGRAMS = 1024


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND of `parts` if `needs_all`, otherwise OR."""

    needs_all: bool
    parts: tuple["str | TrigramQuery", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def holds_for(self, doc_trigrams: Column) -> Column:
        """Build a predicate that checks whether an array of trigrams satisfies the query."""
        conditions = (
            (
                array_contains(doc_trigrams, part)
                if isinstance(part, str)
                else part.holds_for(doc_trigrams)
            )
            for part in self.parts
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, ())


def required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query that all matching texts satisfy, or `MATCH_ALL` if no trigram is required."""
    return _analyze_sequence(syntax.parse(pattern))[1]


def build_trigram_postings(
    docs: DataFrame, only: Iterable[str] | None = None
) -> DataFrame:
    """Build an inverted index with one row per byte `trigram` and `doc` that contains it.

    If `only` is given, build posting lists for just those trigrams, which is enough for one scan.
    """

    def slice_text(text: Column) -> Column:
        starts = sequence(
            lit(1), greatest(length(text) - 2, lit(1)), lit(SLICE_TRIGRAMS)
        )
        return transform(
            starts, lambda start: substring(text, start, SLICE_TRIGRAMS + 2)
        )

    lowercased = lower(text_or_empty()).cast("binary")
    slices = repartition_if_small(docs.select(document_key(), "text")).select(
        "doc", explode(evaluate_once(lowercased, slice_text)).alias("slice")
    )
    positions = slices.where(length("slice") >= 3).select(
        "*", explode(sequence(lit(1), length("slice") - 2)).alias("place")
    )
    trigram = substring("slice", col("place"), 3).cast("string")
    postings = positions.select(trigram.alias("trigram"), "doc")
    if only is not None:
        postings = postings.where(col("trigram").isin(sorted(only)))
    return postings.distinct()


def find_matching_documents(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each `doc` that satisfies any query, with the `names` of the matching queries.

    Posting lists are intersected by grouping on document, so frequent trigrams cause no skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    doc_trigrams = (
        postings.where(col("trigram").isin(query_trigrams))
        .groupBy("doc")
        .agg(collect_set("trigram").alias("found"))
    )
    names = [
        when(query.holds_for(col("found")), name) for name, query in queries.items()
    ]
    matched_names = array_compact(array(*names).cast("array<string>"))
    return doc_trigrams.select("doc", matched_names.alias("names")).where(
        size("names") > 0
    )


ExactStrings = set[str] | None


def _analyze_sequence(nodes: Iterable[tuple]) -> tuple[ExactStrings, TrigramQuery]:
    """Return a sequence's exact match set (None if unknown or too large) and its trigram query."""
    current_strings, is_exact, required = {""}, True, []
    for exact, query in (_analyze_node(*node) for node in nodes):
        if exact and len(current_strings) * len(exact) <= MAX_EXACT_STRINGS:
            current_strings = {
                left + right for left in current_strings for right in exact
            }
        else:
            required += [_query_from_strings(current_strings), query]
            current_strings, is_exact = exact or {""}, False
    return current_strings if is_exact else None, _combine_queries(
        True, [*required, _query_from_strings(current_strings)]
    )


def _analyze_node(opcode, value) -> tuple[ExactStrings, TrigramQuery]:
    if opcode in (syntax.LITERAL, syntax.RANGE):
        low, high = value if opcode is syntax.RANGE else (value, value)
        if high < 0x80:
            return {chr(code).lower() for code in range(low, high + 1)}, MATCH_ALL
    elif opcode is syntax.IN:
        return _analyze_alternation([_analyze_node(*member) for member in value])
    elif opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    elif opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation(
                [_analyze_sequence(body), _analyze_sequence([])]
            )
        exact, query = _analyze_sequence([*body] * min(min_repeats, 3))
        return exact if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _analyze_alternation(
    branches: list[tuple[ExactStrings, TrigramQuery]],
) -> tuple[ExactStrings, TrigramQuery]:
    exact_sets, queries = zip(*branches)
    merged = set().union(*exact_sets) if all(exact_sets) else None
    within_limit = merged and len(merged) <= MAX_EXACT_STRINGS
    return merged if within_limit else None, _combine_queries(False, queries)


def _query_from_strings(strings: set[str]) -> TrigramQuery:
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(strings)
    )
    return _combine_queries(
        False, [_combine_queries(True, trigrams) for trigrams in trigram_lists]
    )


def _combine_queries(
    needs_all: bool, parts: Iterable[str | TrigramQuery]
) -> TrigramQuery:
    unique_parts = dict.fromkeys(parts)
    if MATCH_ALL in unique_parts and not needs_all:
        return MATCH_ALL
    constraints = tuple(part for part in unique_parts if part != MATCH_ALL)
    if len(constraints) == 1 and isinstance(constraints[0], TrigramQuery):
        return constraints[0]
    return TrigramQuery(needs_all, constraints)
