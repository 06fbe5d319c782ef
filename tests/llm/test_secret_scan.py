import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recolake.errors import InvalidSettingsError
from recolake.llm.secret_scan import BASE_RULES, RULES, Rule, scan_secrets
from recolake.llm.trigrams import (
    MATCH_ALL,
    SLICE_TRIGRAMS,
    required_trigrams,
    build_trigram_postings,
)
from tests.llm.brute_force import find_secret_spans
from tests.llm.made_up import documents, sort_rows, generate_text, add_edge_case_rows
from tests.support import rows_of

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
TEXTS = [
    f"é😀 {FAKE_ACCESS_KEY} and AKIASHORT and {FAKE_ACCESS_KEY.lower()}",
    'PassWord" = "made-up-value-1" passwd:short API_KEY=made.up.value.2 apikey : made/up/value/3',
    "token=short secret=token=made-up-value-4",
    f"token={FAKE_ACCESS_KEY} secret=0123456789abcdef0123 0123456789abcde",
    "ſecret=made-up-value-5 toKen=made-up-value-6 secret\n=made-up-value-7",
    f"-----BEGIN MADE UP PRIVATE KEY----- ghp_{'x' * 36} xoxb-{'0' * 12} sk_live_{'x' * 16}",
    f"Bearer {'y' * 24} db://someone:made-up@host.example/path",
    "pas ass ssw swo wor ord, but no match",
    *("x" * (SLICE_TRIGRAMS - shift) + FAKE_ACCESS_KEY for shift in range(5)),
    generate_text(100_000, 1) + f" {FAKE_ACCESS_KEY}" * 3000,
]
ROWS = add_edge_case_rows(list(enumerate(TEXTS)))
PATTERNS = [
    *(rule.pattern for rule in RULES if "(?=" not in rule.pattern),
    *(
        r"ab(c|de)?f{2,}g",
        r"(abc)*def|x",
        r"[a-c]{3}z+",
        r"(?i)(fo+|ba[rz])\d{4}end",
        "né[eé]abc",
    ),
]


def matches_query(query, text):
    part_matches = (
        part in text if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    )
    return all(part_matches) if query.needs_all else any(part_matches)


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=40, deadline=None)
@given(data=st.data())
def test_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(required_trigrams(pattern), text.lower())


def test_queries_contain_only_required_trigrams():
    assignment_query, access_query, hex_query = (
        required_trigrams(rule.pattern) for rule in BASE_RULES
    )
    assert access_query.trigrams() == {"aki", "kia"} and not matches_query(
        access_query, "taking"
    )
    assert matches_query(assignment_query, "my token") and not matches_query(
        assignment_query, "a passage took ken's key"
    )
    assert hex_query == MATCH_ALL == required_trigrams("abc|d")


@pytest.mark.parametrize(
    "rules", [RULES, BASE_RULES[2:]], ids=["all rules", "no trigrams"]
)
def test_spans_match_full_scan(spark, either_plan, rules):
    expected = [(doc_id, find_secret_spans(text, rules)) for doc_id, text in ROWS]
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in rules
    }
    assert rows_of(scan_secrets(documents(spark, ROWS), rules)) == sort_rows(expected)


def test_indexed_rules_scan_only_candidates_from_prebuilt_index(spark):
    docs = documents(spark, [(n, f"{FAKE_ACCESS_KEY} {'f' * 16}") for n in (0, 1)])
    secrets_df = scan_secrets(
        docs, BASE_RULES, build_trigram_postings(docs).where("doc.doc_id = 0")
    )
    assert rows_of(secrets_df.select("doc_id", "spans.kind")) == [
        (0, ["access", "hex"]),
        (1, ["hex"]),
    ]


def test_rejects_rule_that_matches_empty_string():
    with pytest.raises(InvalidSettingsError):
        Rule("anything", "a*")
