"""Tests for personal data (PII) detection and redaction. All addresses and numbers are synthetic."""

from termflock.llm.personal_data import BootstrapConfig, PersonalDataDetector
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)


def collect_detected_values(spark, texts, config=BootstrapConfig()):
    rows = (
        PersonalDataDetector(make_documents(spark, enumerate(texts)), config)
        .annotate()
        .collect()
    )
    spans = [
        (row.text, span)
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    ]
    return {text[span.start : span.end] for text, span in spans}


def test_bootstrapping_finds_new_values_from_seed_patterns(spark):
    local_numbers = [f"(555) 010-{number:04}" for number in range(20)]
    texts = [f"Please call me on +1 555 019 {number:04} today" for number in range(200)]
    texts += [f"Do call me on {number}." for number in local_numbers]
    texts += [f"Pager: {number}" for number in [*local_numbers, "77-1234"]]
    texts += [
        "A note said 77-1234 and no more",
        "Call me on Monday",
        "Call me on 1 May",
    ]
    texts += [f"Invoice {number} is due" for number in range(700_000, 700_040)]
    texts += [f"Invoice 10.0.0.{number} is due" for number in range(6)]
    assert collect_detected_values(spark, texts, BootstrapConfig(max_rounds=1)) == set(
        local_numbers
    )
    assert collect_detected_values(spark, texts) == {*local_numbers, "77-1234"}


def test_single_repeated_seed_does_not_create_pattern(spark):
    texts = [f"{i} build 10.2.3.4 is out" for i in range(50)] + [
        "build 20240131 is out"
    ]
    assert not collect_detected_values(spark, texts)


def test_redacts_edge_case_rows(spark, either_plan):
    filler = "word " * 50_000
    cases = [
        (1, "🙂 ann@10.0.0.7, 300.1.1.1", "🙂 [EMAIL], 300.1.1.1"),
        (1, "🙂 ann@10.0.0.7, 300.1.1.1", "🙂 [EMAIL], 300.1.1.1"),
        (
            1,
            "4111-1111-1111-1111 or 4111-1111-1111-1112",
            "[CARD] or 4111-1111-1111-1112",
        ),
        (None, filler + "+44 (20) 7946.0000", filler + "[PHONE]"),
        (2, None, None),
        (3, "", ""),
    ]
    docs = with_colliding_columns(make_documents(spark, [case[:2] for case in cases]))
    redacted = PersonalDataDetector(docs).redact().collect()
    assert_same_rows([row[:2] for row in redacted], [case[::2] for case in cases])
    assert_colliding_columns_preserved(redacted)
