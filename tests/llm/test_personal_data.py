"""Tests for rule-based and bootstrapped PII detection. All addresses and numbers are synthetic."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.personal_data import find_personal_data, find_rule_spans
from farelake.llm.spans import redact
from tests.llm import brute_force
from tests.llm.corpora import collect_and_check_columns, documents, with_clashes

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0",
    "255",
    "256",
    "x.y",
    "1.2.3",
    "٣",
]
TEXT_FRAGMENTS += ["4111111111111111", "4111 1111-1111 111", "+1 555 01", "a@b.c"]


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert [span[:3] for span in find_rule_spans(text)] == brute_force.personal_data(
        text
    )


def learnt(result_df):
    return {
        (span.kind, row.text[span.start : span.end])
        for row in result_df.collect()
        for span in row.spans
        if span.learnt
    }


def test_bootstrapping_iteratively_learns_identifiers_from_trusted_contexts(spark):
    phone_numbers = [f"555-01{n:02}" for n in range(8)]
    texts = [f"call me on +1 202 555 01{n:02} any time" for n in range(40)]
    texts += [f"Call me on {number} any time" for number in phone_numbers]
    texts += [f"fax: {number}" for number in [*phone_numbers, "020 7946 0000"]]
    texts += [f"write to {name}@example.com" for name in "abcdefgh"]
    texts += ["write to kim [at] example [dot] com", "order +1 202 555 0199"]
    texts += [f"order {n}000000" for n in range(1, 9)]
    docs_df = documents(spark, enumerate(texts))

    first_pass = {("phone", number) for number in phone_numbers} | {
        ("email", "kim [at] example [dot] com")
    }
    assert learnt(find_personal_data(docs_df, iterations=1)) == first_pass
    assert learnt(find_personal_data(docs_df)) == first_pass | {
        ("phone", "020 7946 0000")
    }


def test_bootstrapping_runs_until_convergence(spark):
    known_ids = [f"E-{n}0000" for n in range(10)]
    id_pairs = [[f"E-{step}1111", f"E-{step}2222"] for step in range(6)]
    # Each context word is trusted only after the previous word has yielded their shared ID pair.
    texts = [
        f"{word} {staff_id}"
        for step, word in enumerate(["staff", "badge", "desk", "locker", "payroll"])
        for staff_id in [*known_ids, *id_pairs[step], *id_pairs[step + 1]]
    ]
    seeds = [(staff_id, "staff") for staff_id in [*known_ids, *id_pairs[0]]]
    seeds = spark.createDataFrame(seeds, ["instance", "kind"])
    result_df = find_personal_data(documents(spark, enumerate(texts)), seeds)
    assert learnt(result_df) == {("staff", text.split()[1]) for text in texts}


def test_bootstrapping_learns_new_pii_type_from_seeds_and_ignores_duplicate_evidence(
    spark,
):
    texts = [f"staff no. E-{n}2345" for n in range(8)]
    texts += ["host 192.0.2.1"] * 300 + ["host 99887766"]
    seeds = spark.createDataFrame(
        [(f"E-{n}2345", "staff") for n in range(7)], ["instance", "kind"]
    )
    result_df = find_personal_data(documents(spark, enumerate(texts)), seeds)
    assert learnt(result_df) == {("staff", f"E-{n}2345") for n in range(8)}


def test_redacts_edge_cases_using_per_row_code_point_spans(spark):
    text = "\U0001f695 a@192.0.2.1!"
    long_text = "a" * 500_000 + " " + "7" * 500_000 + " @"
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, None),
        (2, ""),
        (3, f"{long_text} b@example.com"),
    ]
    result_df = redact(
        find_personal_data(with_clashes(documents(spark, rows), "spans", "redacted"))
    )
    redacted_text = "\U0001f695 [EMAIL]!"
    actual = (
        (row.doc_id, len(row.spans), row.redacted)
        for row in collect_and_check_columns(result_df)
    )
    assert Counter(actual) == {
        (None, 2, redacted_text): 1,
        (1, 2, redacted_text): 2,
        (1, 0, ""): 1,
        (2, 0, ""): 1,
        (3, 1, f"{long_text} [EMAIL]"): 1,
    }


def test_empty_input(spark):
    assert find_personal_data(documents(spark, {})).select("spans").isEmpty()
