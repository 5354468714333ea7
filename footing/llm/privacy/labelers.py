"""Candidate PII spans and the weak-supervision labeling functions that vote on them.

Everything is implemented as column expressions. A labeling function votes 1 for PII, -1 for not
PII, or 0 to abstain.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    exists,
    forall,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from footing.llm.expressions import bind, find_regex_matches

_CONTEXT_CHARS = 40

# Gazetteers: common English, German, French and Spanish words for each category, in lowercase.
_GIVEN_NAMES = """
    alice ana andreas anna anne antonio barbara carlos carmen catherine charles claire daniel david
    elizabeth emily emma francisco françois george hans helen isabel jacques james jane javier jean
    jennifer john josé joseph juan julia jürgen karen klaus laura linda lucía luis manuel margaret
    maria maría marie mary michael michel monika nathalie nicolas patricia paul pedro peter philippe
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split()
_FAMILY_NAMES = """
    anderson becker bernard brown clark davis dubois dupont durand fernández fischer garcia garcía
    gómez gonzález harris hoffmann jackson johnson jones laurent lefebvre leroy lópez martin
    martínez meyer miller moore moreau müller pérez robinson rodríguez sánchez schmidt schneider
    schulz smith taylor thompson wagner weber williams wilson
""".split()
_NON_PERSON_WORDS = """
    airport apache bank church city college commons company foundation general hospital hotel
    institute kingdom licence license museum national new public saint school states united
    university version
""".split()
_STREET_WORDS = "avenida avenue boulevard calle drive lane road rue street".split()
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook protonmail yahoo".split()

# Context words indicating that the following number or name is not PII.
_NON_PII_CUES = (
    "build|example|invoice|isbn|order|published|release|released|serial|sku|version"
)

_PHONE_CUES = "call|fax|mobile|phone|tel|telefon|teléfono|téléphone"


@dataclass(frozen=True)
class PiiType:
    """A category of PII and the rules for detecting it.

    ``pattern`` matches candidate spans in texts that pass the prefilter named by ``sign``. ``cues``
    are context words that precede such a span, and ``is_valid`` validates its value. If ``certain``
    is set, valid spans are reported regardless of the votes.
    """

    name: str
    sign: str
    pattern: str
    cues: str
    is_valid: Callable[[Column], Column] | None = None
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(_extract_digits(value)),
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    luhn_sum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return size(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return size(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return remainder == 1


# Possessive quantifiers and lookbehinds keep matching linear in time and avoid stack overflows,
# even on a megabyte of digits or letters.
PII_TYPES = (
    PiiType(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contact|correo|courriel|e-?mail|write to",
        lambda value: lit(True),
        certain=True,
    ),
    PiiType(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "address|client|host|ip|login from",
        _is_ip_address,
        certain=True,
    ),
    PiiType(
        "card",
        "digit",
        r"[0-9](?:[\x20-]?[0-9])++",
        "amex|card|carte|kreditkarte|mastercard|tarjeta|visa",
        _is_card_number,
        certain=True,
    ),
    PiiType(
        "phone",
        "digit",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUES,
        _is_phone_number,
        certain=True,
    ),
    PiiType(
        "local_phone",
        "digit",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _PHONE_CUES,
    ),
    PiiType(
        "national_id",
        "digit",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "social security|ssn|taxpayer",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    PiiType(
        "bank_account",
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "account|compte|cuenta|iban|konto",
        _is_iban,
    ),
    PiiType(
        "birth_date",
        "digit",
        r"\d(?<![\d./-].)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\d)",
        "birth|birthday|born|dob|geboren|nacid[ao]|née?",
    ),
    PiiType(
        "address",
        "digit",
        r"\d(?<![\d.-].)\d{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        "address|adresse|dirección|lives? at|ship to",
    ),
    PiiType(
        "name",
        "any",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Dr|Frau|Herr|Madame|Monsieur|Mrs?|Ms|Señora?)"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        "dear|dr|frau|herr|madame|monsieur|mrs?|ms|name|patient|señora?|signed",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return the spans matched by any PII pattern, ordered by PII type and then by start offset.

    Each span has the fields of :func:`find_regex_matches`, its ``kind``, and the flags ``valid``
    (null if the type has no validator), ``certain`` and ``cued`` (preceded by a context cue).
    """

    def build_span(pii_type: PiiType, match: Column) -> Column:
        valid = (
            pii_type.is_valid(match["value"])
            if pii_type.is_valid
            else lit(None).cast("boolean")
        )
        return struct(
            lit(pii_type.name).alias("kind"),
            *(
                match[field].alias(field)
                for field in ("start", "end", "value", "before", "after")
            ),
            valid.alias("valid"),
            (valid if pii_type.certain else lit(False)).alias("certain"),
            _has_preceding_cue(match["before"], pii_type.cues).alias("cued"),
        )

    def find_spans_of_type(pii_type: PiiType, prefilters: Column) -> Column:
        matches = find_regex_matches(text, pii_type.pattern, _CONTEXT_CHARS)
        spans = transform(matches, lambda match: build_span(pii_type, match))
        return when(prefilters[pii_type.sign], spans).otherwise(array())

    prefilters = struct(
        text.contains("@").alias("at"),
        text.rlike("[0-9]").alias("digit"),
        text.isNotNull().alias("any"),
    )
    return bind(
        prefilters,
        lambda flags: concat(
            *(find_spans_of_type(pii_type, flags) for pii_type in PII_TYPES)
        ),
    )


def _has_preceding_cue(before: Column, cues: str) -> Column:
    """Check whether a cue precedes the span, with at most two filler words in between."""
    filler_words = "address|am|at|el|is|le|me|no|number|on|us"
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:[ .]+(?:{filler_words})){{0,2}}[\s.:=#]*\z"
    )


def _matches_gazetteer(span: Column, kind: str, gazetteer: list[str]) -> Column:
    tokens = regexp_extract_all(lower(span["value"]), lit(r"\p{L}+"), 0)
    return (span["kind"] == kind) & exists(tokens, lambda token: token.isin(gazetteer))


def _is_inside_token(span: Column) -> Column:
    return span["before"].rlike(r"[\w/]\z") | span["after"].rlike(r"^[\w/]")


def _is_sentence_start(span: Column) -> Column:
    return (span["start"] == 0) | span["before"].rlike(r"[.!?\n]\s*\z")


def _vote_if(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes on candidate spans. ``trust`` is its prior accuracy."""

    name: str
    trust: float
    vote: Callable[[Column], Column]


_PATTERN_LABELING_FUNCTIONS = (
    LabelingFunction(
        "checked_format",
        0.95,
        lambda span: _vote_if(span["valid"]) - _vote_if(~span["valid"]),
    ),
    LabelingFunction(
        "everyday_shape", 0.8, lambda span: -_vote_if(span["valid"].isNull())
    ),
    LabelingFunction(
        "area_code",
        0.9,
        lambda span: _vote_if(span["value"].rlike(r"\([2-9][0-9]{2}\)")),
    ),
    LabelingFunction(
        "placeholder",
        0.95,
        lambda span: -_vote_if(
            span["value"].rlike(r"^\W*+([0-9])(?:\W*+\1)++$|^123.?45.?6.?789")
        ),
    ),
)

_GAZETTEER_LABELING_FUNCTIONS = (
    LabelingFunction(
        "given_name",
        0.8,
        lambda span: _vote_if(_matches_gazetteer(span, "name", _GIVEN_NAMES)),
    ),
    LabelingFunction(
        "family_name",
        0.85,
        lambda span: _vote_if(_matches_gazetteer(span, "name", _FAMILY_NAMES)),
    ),
    LabelingFunction(
        "name_of_thing",
        0.9,
        lambda span: -_vote_if(_matches_gazetteer(span, "name", _NON_PERSON_WORDS)),
    ),
    LabelingFunction(
        "street",
        0.9,
        lambda span: _vote_if(_matches_gazetteer(span, "address", _STREET_WORDS)),
    ),
    LabelingFunction(
        "mail_provider",
        0.9,
        lambda span: _vote_if(_matches_gazetteer(span, "email", _MAIL_PROVIDERS)),
    ),
)

_CONTEXT_LABELING_FUNCTIONS = (
    LabelingFunction("personal_cue", 0.9, lambda span: _vote_if(span["cued"])),
    LabelingFunction(
        "impersonal_cue",
        0.9,
        lambda span: -_vote_if(_has_preceding_cue(span["before"], _NON_PII_CUES)),
    ),
    LabelingFunction(
        "inside_token", 0.8, lambda span: -_vote_if(_is_inside_token(span))
    ),
    LabelingFunction(
        "sentence_capital",
        0.6,
        lambda span: -_vote_if(
            (span["kind"] == "name") & _is_sentence_start(span) & ~span["cued"]
        ),
    ),
)

LABELING_FUNCTIONS = (
    *_PATTERN_LABELING_FUNCTIONS,
    *_GAZETTEER_LABELING_FUNCTIONS,
    *_CONTEXT_LABELING_FUNCTIONS,
)


def auxiliary_features(span: Column) -> list[Column]:
    """Return binary span features that no labeling function votes on."""
    conditions = [
        *(span["kind"] == pii_type.name for pii_type in PII_TYPES),
        span["before"].rlike(r"[:=]\s*\z"),
        span["before"].rlike(r"""["'(<\[]\z"""),
        span["after"].rlike(r"^([,;.\n]|\z)"),
    ]
    return list(map(_vote_if, conditions))
