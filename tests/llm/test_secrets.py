"""Tests for secret detection and masking. All credentials are fake and grant no access."""

import base64
import hashlib
import random
import re
import string
import zlib

import pytest

from footing.llm.privacy.checksums import is_bech32
from footing.llm.privacy.secrets import (
    ALL_RULES,
    SecretScanner,
    find_secrets,
    mask_secrets,
)
from footing.llm.queries import secret_spans
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = re.sub("[0OIl]", "", BASE62)


def encode_in_base(number: int, alphabet: str) -> str:
    quotient, remainder = divmod(number, len(alphabet))
    return (encode_in_base(quotient, alphabet) if quotient else "") + alphabet[
        remainder
    ]


def service_token() -> str:
    body = "MadeUp" * 5
    return f"ghp_{body}{encode_in_base(zlib.crc32(body.encode()), BASE62):0>6}"


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_in_base(int.from_bytes(payload + checksum), BASE58)


def web_token() -> str:
    parts = [b'{"alg":"HS256"}', b'{"sub":"nobody"}', b"a made-up signature"]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def generic_spans(text: str) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?i)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_prefiltered_scan_matches_reference_regexes():
    rng = random.Random(0)
    scanner = SecretScanner(ALL_RULES)
    fragments = [
        *"=: \"'é😀İK",
        "Token",
        "token=",
        "PASSWD",
        "api_key",
        "apikey:",
        "secret",
    ]
    fragments += ["AKIA", "akia", "MADEUP123", "0123abcd", "01234567", "x"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    spans_per_text = list(map(scanner.spans, texts))
    assert spans_per_text == list(map(generic_spans, texts))
    assert {span[0] for spans in spans_per_text for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize("make", [service_token, wallet_key, web_token])
def test_credential_is_detected_only_if_it_passes_validation(make):
    scanner, secret = SecretScanner(ALL_RULES), make()
    assert scanner.spans(f"é {secret} ok") == [(make.__name__, 2, 2 + len(secret))]
    assert scanner.spans(f"é {secret[:5]}Z{secret[6:]} ok") == []


def test_bech32_matches_published_test_vectors():
    assert is_bech32("A12UEL5L")
    assert is_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not is_bech32("A12UEL5M")
    assert not is_bech32("x1b4n0q5v")


def test_masks_secrets_in_edge_case_rows(spark):
    private_key = f"-----BEGIN TEST PRIVATE KEY-----\n{'MadeUp' * 10}\n-----END TEST PRIVATE KEY-----"
    nested_secret = f'é token = "{"ab12" * 8}" ok'
    long_text = make_random_text(0, 100_000)
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, private_key),
        (4, nested_secret),
        (4, nested_secret),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, f"{long_text} {'f' * 200_000}")])
    )
    masked_df = mask_secrets(docs_df)
    assert masked_df.drop("text").collect() == docs_df.drop("text").collect()
    assert [row.text for row in masked_df.collect()] == [
        *BLANK_TEXTS,
        "[REDACTED]",
        *['é [REDACTED]" ok'] * 2,
        f"{long_text} [REDACTED]",
    ]
    assert [len(row.secrets) for row in find_secrets(docs_df).collect()] == [
        0,
        0,
        0,
        1,
        2,
        2,
        1,
    ]


def test_empty_table(spark):
    assert mask_secrets(make_documents_df(spark, [])).isEmpty()


def test_recorded_documents_match_reference_regexes(spark, recorded_data):
    rows_by_id = {
        row.doc_id: row for row in secret_spans(spark, recorded_data).collect()
    }
    for doc in read_table_rows(recorded_data, "documents"):
        row = rows_by_id[doc["doc_id"]]
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in generic_spans(doc["text"])
        )
        assert row[1:4] == tuple(map(expected_spans.count, ("assign", "access", "hex")))
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )
