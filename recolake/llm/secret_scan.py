"""Scan texts for credentials, using a trigram index to prefilter the documents for each rule."""

from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from recolake.errors import InvalidSettingsError
from recolake.llm.corpus import (
    document_key,
    repartition_if_small,
    evaluate_once,
    text_or_empty,
)
from recolake.llm.trigrams import (
    MATCH_ALL,
    find_matching_documents,
    required_trigrams,
    build_trigram_postings,
)
from recolake.operators.joins import broadcast_if_small
from recolake.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. The regex must be valid in both Java and Python.

    Capture group `group` holds the secret. Matches whose secret is shorter than `min_length` are
    dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def __post_init__(self):
        if syntax.parse(self.pattern).getwidth()[0] == 0:
            raise InvalidSettingsError(
                f"The pattern for {self.kind} can match an empty string."
            )


# Credential assignments, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a publicly documented format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("bearer", r"(?i)bearer ([A-Za-z0-9._~+/-]+=*)", min_length=20, group=1),
    Rule("url_password", r"://[^\s/:@]+:([^\s/:@]+)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and the matched `spans` (`kind`, `start`, `end`, `secret_length`) per row.

    A span covers the full match, as zero-based code point offsets with an exclusive end. Each rule
    yields its leftmost non-overlapping matches. Spans are sorted by start offset, then by rule.
    Null texts and texts without matches get an empty list.

    Each rule scans only the candidate documents from the trigram index, or all documents if it has
    no required trigram. `postings` may be the stored output of `build_trigram_postings` for the
    same documents; otherwise the required posting lists are built first.
    """
    queries = {
        str(index): required_trigrams(rule.pattern) for index, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if postings is None:
        query_trigrams = set().union(
            *(query.trigrams() for query in indexed_queries.values())
        )
        postings = build_trigram_postings(docs, only=query_trigrams)
    candidates = broadcast_if_small(
        materialize(find_matching_documents(postings, indexed_queries))
    )

    texts = repartition_if_small(docs.select(document_key(), text_or_empty())).join(
        candidates, "doc", "left"
    )
    match_exprs = [
        when(
            (
                array_contains("names", rule_id)
                if rule_id in indexed_queries
                else lit(True)
            ),
            _match_lengths(rule),
        )
        for rule_id, rule in zip(queries, rules)
    ]
    matches = texts.select(
        "doc", posexplode(array(*match_exprs)).alias("rule", "matches")
    )
    doc_spans = docs.select(document_key()).join(
        _build_spans(matches, rules), "doc", "left"
    )
    return doc_spans.select("doc.doc_id", coalesce("spans", array()).alias("spans"))


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match, its preceding gap and its secret, or null if none match."""

    def extract_group(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def compute_lengths(matches: Column) -> Column:
        substrings = {
            "gap": F.slice(split("text", rule.pattern), 1, size(matches)),
            "length": matches,
            "secret_length": extract_group(rule.group) if rule.group else matches,
        }
        lengths = [
            transform(values, length).alias(name) for name, values in substrings.items()
        ]
        return when(size(matches) > 0, arrays_zip(*lengths))

    return evaluate_once(extract_group(0), compute_lengths)


def _build_spans(matches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute match offsets from a running sum of lengths and collect valid spans per document."""
    exploded = matches.select(
        "doc", "rule", posexplode("matches").alias("place", "match")
    )
    distinct_matches = exploded.distinct().select("doc", "rule", "place", "match.*")
    window_spec = Window.partitionBy("doc", "rule").orderBy("place")
    with_offsets = distinct_matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window_spec)
    )
    start = col("end") - col("length")
    kind = lit([rule.kind for rule in rules])[col("rule")]
    min_length = lit([rule.min_length for rule in rules])[col("rule")]
    span = struct(kind.alias("kind"), start.alias("start"), "end", "secret_length")
    sorted_spans = sort_array(collect_list(struct(start, "rule", span.alias("span"))))
    valid_matches = with_offsets.where(col("secret_length") >= min_length)
    return valid_matches.groupBy("doc").agg(sorted_spans["span"].alias("spans"))
