"""PII tests. All names, addresses and numbers are synthetic or published sample values."""

import hashlib
import random
import re

import numpy as np
import pytest

from footing.llm.privacy.personal_data import (
    estimate_labeler_accuracies,
    detect_pii,
    fit_pii_model,
    mask_pii,
)
from footing.llm.queries import personal_data_spans
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)

MASKING_CASES = {
    "write to a.b@mail.example today": "write to [EMAIL] today",
    "😀 from 192.0.2.7 or 192.0.2.777": "😀 from [IP] or 192.0.2.777",
    "card 4111 1111 1111 1111, not 4111111111111112": "card [CARD], not 4111111111111112",
    "dial +1 (212) 555-0142 now": "dial [PHONE] now",
    "call me at 212-555-0142": "call me at [LOCAL_PHONE]",
    "order no. 212-555-0142": "order no. 212-555-0142",
    "SSN: 078-05-1120": "SSN: [NATIONAL_ID]",
    "pay DE89 3704 0044 0532 0130 00 soon": "pay [BANK_ACCOUNT] soon",
    "she was born on 1950-03-04": "she was born on [BIRTH_DATE]",
    "it was released on 2020-03-04": "it was released on 2020-03-04",
    "he lives at 12 Invented Street": "he lives at [ADDRESS]",
    "we met Maria Garcia there": "we met [NAME] there",
    "Dear Peter Zzyzx, hello": "Dear [NAME], hello",
    "under the General Public License": "under the General Public License",
    "over the Blue Ridge we went": "over the Blue Ridge we went",
}


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


def certain_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [*MASKING_CASES] * 20 + [
        make_random_text(seed, 30).title() for seed in range(200)
    ]
    return fit_pii_model(
        with_conflicting_columns(make_documents_df(spark, enumerate([*texts, None])))
    )


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.9, 0.8, 0.7, 0.6, 0.85])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < true_accuracies, labels, -labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = estimate_labeler_accuracies(patterns, counts, trust=np.full(5, 0.85))
    assert estimates == pytest.approx(true_accuracies, abs=0.02)


def test_labeler_votes_resolve_ambiguous_spans(spark, model):
    masked_df = mask_pii(make_documents_df(spark, enumerate(MASKING_CASES)), model)
    assert [row.text for row in masked_df.collect()] == list(MASKING_CASES.values())


def test_certain_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [*"a_é😀@.+- ()\n", "a@b.c", "1.", "25.", "0256.", "7", "+49", "555"]
    fragments += ["4111111111111111"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    detections = detect_pii(make_documents_df(spark, enumerate(texts)), model).collect()
    spans = [
        [span[:3] for span in row.personal_data if span.certain] for row in detections
    ]
    assert spans == list(map(certain_spans, texts))
    assert {span[0] for doc_spans in spans for span in doc_spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_handles_long_runs_and_many_spans_without_truncation(spark, model):
    texts = [
        "1 " * 100_000,
        f"{'a' * 300_000} @",
        f"x@{'y.' * 50_000}z",
        "é a@b.c " * 10_000,
    ]
    detections_df = detect_pii(make_documents_df(spark, enumerate(texts)), model)
    assert [len(row.personal_data) for row in detections_df.collect()] == [
        0,
        0,
        1,
        10_000,
    ]


def test_handles_edge_case_rows_and_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_pii_model(empty_df)
    rows = [*enumerate(BLANK_TEXTS), (None, "a@b.c"), (5, "a@b.c"), (5, "a@b.c")]
    detections_df = detect_pii(
        with_conflicting_columns(make_documents_df(spark, rows)), untrained_model
    )
    assert [len(row.personal_data) for row in detections_df.collect()] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert detect_pii(empty_df, untrained_model).isEmpty()


def test_recorded_documents_are_scanned_without_python_udfs(spark, recorded_data):
    result = personal_data_spans(spark, recorded_data)
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())
    detections = {row.doc_id: row for row in result.collect()}
    for doc in read_table_rows(recorded_data, "documents"):
        row = detections[doc["doc_id"]]
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in certain_spans(doc["text"])
        )
        assert row[1:5] == tuple(
            map(expected_spans.count, ("email", "ip", "card", "phone"))
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )
