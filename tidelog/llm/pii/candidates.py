"""Generate candidate PII spans with format and context features.

All patterns run in time linear in the text length: their quantifiers are possessive or bounded,
and matches begin only at the start of a run of matching characters.
"""

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelog.llm.columns import let, null_to_empty, prefix_scan

SPAN_TYPE = (
    "struct<start: int, end: int, kind: string, certain: boolean, features: array<int>>"
)

_CONTEXT_CHARS = 28
# Keywords that usually mean the following number or code is not PII.
_NON_PII_KEYWORDS = (
    "version|release|build|commit|sha|md5|hash|checksum|digest|order|invoice|serial|isbn|part|"
    "item|tracking|ticket|section|page|total|published|updated|uuid"
)
# Every pattern requires one of these characters, and most texts contain none.
_CANDIDATE_PREFILTER = r"[0-9@(\[]"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for candidate spans of one PII kind, with a format validator and context keywords.

    If `decisive` is set, a span that passes `check` counts as PII regardless of the model score.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    cues: str
    decisive: bool = False


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda span: F.length(_extract_digits(span)).between(min_digits, max_digits)


def _matches_pattern(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.rlike(pattern)


def _is_ip_address(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(span: Column) -> Column:
    """Return whether the span has 14 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(_extract_digits(span)), ""), weight_digit)
    checksum = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.when(_has_digit_count(14, 19)(span), checksum % 10 == 0).otherwise(False)


def _is_iban(span: Column) -> Column:
    """Return whether the span has a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.replace(
        F.concat(F.substr(span, F.lit(5)), F.left(span, F.lit(4))), F.lit(" ")
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_SPELLED_AT = r" ?[(\[]at[)\]] ?"
_SPELLED_DOT = r" ?[(\[]dot[)\]] ?"
_EMAIL_KEYWORDS = "mail|contact|write to|reach"
_IP_KEYWORDS = "ip|address|client|host|from"
_PHONE_KEYWORDS = "phone|tel|call|mobile|fax|cell"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        _matches_pattern("@"),
        _EMAIL_KEYWORDS,
        decisive=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        _IP_KEYWORDS,
        decisive=True,
    ),
    CandidateGenerator(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        "card|visa|amex",
        decisive=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_digit_count(10, 15),
        _PHONE_KEYWORDS,
        decisive=True,
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_SPELLED_AT}{_DOMAIN_LABEL}(?:(?:\.|{_SPELLED_DOT}){_DOMAIN_LABEL})*+",
        _matches_pattern(r"(\.|dot[)\]] ?)[A-Za-z]{2,6}$"),
        _EMAIL_KEYWORDS,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+",
        _matches_pattern("::|(:[^:]+){7}"),
        _IP_KEYWORDS,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])\(?[0-9]{2,4}+\)?[ .-][0-9]{3,4}+[ .-][0-9]{3,4}+(?![0-9])",
        _matches_pattern(r"^(\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}$"),
        _PHONE_KEYWORDS,
    ),
    CandidateGenerator(
        "national_id",
        "(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\\1[0-9]{4}(?![0-9])",
        _matches_pattern("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        "ssn|social security|taxpayer",
    ),
    CandidateGenerator(
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?+",
        _is_iban,
        "iban|account|bank|transfer",
    ),
    CandidateGenerator(
        "birth_date",
        "(?<![0-9])[0-9]{1,4}+([./-])[0-9]{1,2}+\\1[0-9]{1,4}+(?![0-9])",
        _matches_pattern("^(19|20)[0-9]{2}|(19|20)[0-9]{2}$"),
        "born|birth|dob",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        _matches_pattern("[A-Za-z]"),
        "token|key|secret|password|bearer",
    ),
)
PII_KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))


@functools.cache
def candidate_spans(text: str) -> Column:
    """Return all generators' candidate spans in the `text` column, as an array of `SPAN_TYPE`.

    Offsets are in code points and end-exclusive. Each generator yields its leftmost
    non-overlapping matches; spans from different generators may overlap.
    """

    def generate_candidates(content: Column) -> Column:
        splits = F.array(
            *(_cut(content, generator.pattern) for generator in GENERATORS)
        )
        spans = F.flatten(F.transform(splits, _extract_spans))
        return F.when(content.rlike(_CANDIDATE_PREFILTER), spans).otherwise(
            _empty_spans()
        )

    return let(null_to_empty(text), generate_candidates)


def _cut(text: Column, pattern: str) -> Column:
    """Split `text` into regex `matches` and the `gaps` around them.

    Offsets and context can then be derived without indexing into the text.
    """

    def with_gaps(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern))
        return F.struct(matches.alias("matches"), gaps.alias("gaps"))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def _extract_spans(cut: Column, generator_no: Column) -> Column:
    """Build spans with offsets and features from one generator's matches."""
    matches, gaps = cut["matches"], cut["gaps"]

    def dispatch(build_expr: Callable[[CandidateGenerator], Column]) -> Column:
        cases = (
            F.when(generator_no == i, build_expr(gen))
            for i, gen in enumerate(GENERATORS)
        )
        return F.coalesce(*cases)

    def build_span(
        match: Column, index: Column, end: Column, is_valid: Column
    ) -> Column:
        before = F.lower(F.right(gaps[index], F.lit(_CONTEXT_CHARS)))
        after = F.left(gaps[index + 1], F.lit(2))
        features = (
            is_valid,
            F.length(match),
            F.length(_extract_digits(match)),
            F.regexp_count(match, F.lit("[A-Z]")),
            F.regexp_count(match, F.lit("[^0-9A-Za-z]")),
            dispatch(
                lambda generator: before.rlike(
                    f"(?<![a-z])(?:{generator.cues})(?![a-z])"
                )
            ),
            before.rlike(f"(?<![a-z])(?:{_NON_PII_KEYWORDS})(?![a-z])"),
            before.rlike("[=:] ?[\"']?$"),
            before.rlike("[0-9a-z][./-]?$") | after.rlike("^[./-]?[0-9A-Za-z]"),
            *(generator_no == i for i in range(len(GENERATORS))),
        )
        is_decisive = F.lit([generator.decisive for generator in GENERATORS])[
            generator_no
        ]
        return F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            F.lit([generator.kind for generator in GENERATORS])[generator_no].alias(
                "kind"
            ),
            (is_valid & is_decisive).alias("certain"),
            F.array(*(feature.cast("int") for feature in features)).alias("features"),
        )

    def build_spans(ends: Column) -> Column:
        def match_to_span(match: Column, index: Column) -> Column:
            check = dispatch(lambda generator: generator.check(match))
            return let(
                check,
                lambda is_valid: build_span(match, index, ends[index + 1], is_valid),
            )

        return F.transform(matches, match_to_span)

    offset_deltas = F.transform(
        matches, lambda match, index: F.length(gaps[index]) + F.length(match)
    )
    spans = let(prefix_scan(offset_deltas, operator.add), build_spans)
    return F.when(F.size(matches) > 0, spans).otherwise(_empty_spans())


def _empty_spans() -> Column:
    return F.array().cast(f"array<{SPAN_TYPE}>")
