"""Secret scanning in three stages, each narrowing the candidates for the next.

Aho-Corasick automata match the keywords of all rules at once, so extra rules add little cost.
A rule's regex is then evaluated only at offsets where one of its keywords starts. Finally, each
match is validated by the rule's test: the checksum embedded in its format, or a minimum length.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, lit, struct

from footing.llm.batches import limit_arrow_batch_size, iter_text_chunks
from footing.llm.expressions import merge_spans, replace_spans
from footing.llm.privacy.checksums import (
    has_crc32_suffix,
    has_jwt_header,
    is_base58check,
    is_bech32,
)
from footing.llm.rows import expand_struct

# Byte translation tables that normalize the text before keyword matching.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_TO_ZERO_TABLE = bytes.maketrans(b"0123456789abcdef", b"0" * 16)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Every match of ``pattern`` that can pass ``test`` must start with one of ``keywords`` once
    the text is normalized with the ``view`` translation table.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    test: Callable[[re.Match], bool]
    view: bytes = LOWERCASE_TABLE


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule("access", ("akia",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    SecretRule(
        "hex",
        ("0" * 16,),
        "[0-9a-f]+",
        lambda match: len(match[0]) >= 16,
        HEX_TO_ZERO_TABLE,
    ),
)

FORMAT_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        lambda match: has_crc32_suffix(match[0]),
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        lambda match: is_base58check(match[0]),
    ),
    SecretRule(
        "age_key",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[0-9A-Z]{58}\b",
        lambda match: is_bech32(match[0]),
    ),
    SecretRule(
        "web_token",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}",
        lambda match: has_jwt_header(match[0]),
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----([\w+/=\s\\]++)-----END \1PRIVATE KEY-----",
        lambda match: len(match[2]) >= 48,
    ),
)

ALL_RULES = (*GENERIC_RULES, *FORMAT_RULES)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES) -> DataFrame:
    """Add a ``secrets`` column: an array of spans with ``kind``, ``start`` and ``end``.

    Spans are ordered by start, then by rule. Each rule yields its leftmost non-overlapping matches
    over the full text; spans from different rules may overlap. Null or empty text has no spans.
    Rows with a null id and duplicate rows are scanned normally, and empty input returns no rows.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in iter_text_chunks(batches):
            yield pa.array(list(map(scanner.spans, texts.to_pylist())), _SPANS_TYPE)

    limit_arrow_batch_size(docs.sparkSession)
    return expand_struct(docs, struct(scan_batches("text").alias("secrets")))


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans from :func:`find_secrets` with ``mask``, keeping all rows and columns."""
    scanned_df = find_secrets(docs.select("text", struct("*").alias("row")), rules)
    masked_text = replace_spans(
        col("row.text"), merge_spans(col("secrets")), lambda _: lit(mask)
    )
    return scanned_df.select(inline(array(col("row").withField("text", masked_text))))


class SecretScanner:
    """Scans text for secrets, using rules compiled once per task."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                entries = automaton.get(keyword) if keyword in automaton else []
                automaton.add_word(keyword, [*entries, (rule_idx, len(keyword))])
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        spans, last_match_end = [], [0] * len(self._rules)
        for start, rule_idx in sorted(self._hits(text)):
            if start >= last_match_end[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                last_match_end[rule_idx] = match.end()
                if self._rules[rule_idx].test(match):
                    spans.append((self._rules[rule_idx].kind, start, match.end()))
        return spans

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per code point so offsets in the normalized text match the original.
        ascii_bytes = text.encode("ascii", "replace")
        for translation_table, automaton in self._automata.items():
            for end_idx, entries in automaton.iter(
                ascii_bytes.translate(translation_table).decode()
            ):
                for rule_idx, length in entries:
                    yield end_idx - length + 1, rule_idx
