"""Detect and redact PII using only built-in Spark SQL functions, so no Python runs on the executors.

For each PII type, a regex finds candidate spans, a validator checks them, and nearby keywords raise or lower
their scores. Rows are processed independently in a single scan, without a shuffle.

The patterns use possessive quantifiers and do not restart inside a run of characters that already failed to match.
They match the same text as their naive forms, but run in linear time and cannot overflow the stack on long input.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.llm.arrays import let, prefix_scan

MIN_SCORE = 0.5

# Context window size in characters on each side of a span, and the score adjustments for keywords found there.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, -0.25


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from the value."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        # Map every second digit to the digit sum of its doubled value.
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an account number passes the ISO 7064 mod-97 check.

    Expects digits and uppercase letters, starting with the country code and check digits.
    """
    rotated = F.regexp_replace(account, "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[Column], Column] | None = None
) -> Callable[[Column], Column]:
    def validate(digits: Column) -> Column:
        has_valid_length = F.length(digits).between(min_digits, max_digits)
        return (
            F.when(has_valid_length, check(digits)).otherwise(False)
            if check
            else has_valid_length
        )

    return lambda value: let(extract_digits(value), validate)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_iban(value: Column) -> Column:
    return let(
        F.replace(value, F.lit(" ")),
        lambda account: F.length(account).between(15, 34) & passes_mod_97(account),
    )


@dataclass(frozen=True)
class Rule:
    """Detection rule for one PII type. ``needs`` is a cheap prefilter regex that matches whenever ``pattern`` does."""

    kind: str
    pattern: str
    score: float
    validator: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    needs: str = "[0-9]"


_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "diners",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku")

# These rules score above MIN_SCORE regardless of context.
HIGH_CONFIDENCE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.8,
        _is_ip_address,
        ("ip", "host", "server", "address"),
        ("version", "release", "build", "section"),
    ),
    Rule(
        "card",
        _DIGIT_RUN,
        0.85,
        _make_digit_validator(16, 19, passes_luhn),
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        _make_digit_validator(8, 15),
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
)

# These rules need a nearby supporting keyword to reach MIN_SCORE, except IBAN, which has a strong checksum.
CONTEXT_RULES = (
    Rule(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)\b",
        0.8,
        _is_iban,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Rule(
        "short_card",
        _DIGIT_RUN,
        0.3,
        _make_digit_validator(13, 15, passes_luhn),
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Rule(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.35,
        # Reject area, group and serial numbers that are never issued.
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        ("ssn", "social security"),
        _SERIAL_WORDS,
    ),
    Rule(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,8}+(?:[ .-][0-9]{2,8}+)*+",
        0.25,
        _make_digit_validator(9, 11),
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
)

RULES = HIGH_CONFIDENCE_RULES + CONTEXT_RULES


def detect_pii_spans(
    text: Column, rules: Sequence[Rule] = RULES, min_score: float = MIN_SCORE
) -> Column:
    """Return the PII spans that score at least ``min_score``, ordered by rule and then by position.

    Each span has ``kind``, ``score``, the code point offsets ``start`` and ``end`` (exclusive), and the byte offsets
    ``byte_start`` and ``byte_end``. Each rule finds its leftmost non-overlapping matches; a match that fails
    validation is dropped and its substrings are not retried. Spans from different rules may overlap. Null or empty
    text produces no spans.
    """
    prefilters = sorted({rule.needs for rule in rules})

    def apply_rules(prefilter_hits: Column) -> Column:
        rule_spans = (
            F.when(
                prefilter_hits[prefilters.index(rule.needs)], _match_spans(text, rule)
            )
            for rule in rules
        )
        return F.flatten(F.array_compact(F.array(*rule_spans)))

    return F.filter(
        let(F.array(*map(text.rlike, prefilters)), apply_rules),
        lambda span: span["score"] >= min_score,
    )


def _match_spans(text: Column, rule: Rule) -> Column:
    """Return a scored span for each match, or null if there are none. Matches that fail validation get a null score.

    Offsets are prefix sums of the match and gap lengths, because seeking in UTF-8 takes linear time.
    """

    def compute_ends(
        matches: Column, gaps: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        return prefix_scan(
            F.transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            ),
            lambda a, b: a + b,
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(rule.kind).alias("kind"),
                _score_match(rule, matches[i], gaps[i], gaps[i + 1]).alias("score"),
                (end["0"] - F.length(matches[i])).alias("start"),
                end["0"].alias("end"),
                (end["1"] - F.octet_length(matches[i])).alias("byte_start"),
                end["1"].alias("byte_end"),
            )

        return F.transform(
            F.arrays_zip(
                compute_ends(matches, gaps, F.length),
                compute_ends(matches, gaps, F.octet_length),
            ),
            to_span,
        )

    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(F.split(text, rule.pattern), lambda gaps: build_spans(matches, gaps)),
        ),
    )


def _score_match(rule: Rule, match: Column, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_BEFORE)), F.left(after, F.lit(CONTEXT_AFTER))
    )
    score = F.lit(rule.score)
    for keywords, delta in ((rule.supporting, SUPPORT), (rule.doubting, DOUBT)):
        if keywords:
            score += F.when(
                context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords))})\b"),
                delta,
            ).otherwise(0.0)
    score = F.round(F.least(score, F.lit(1.0)), 2)
    return F.when(rule.validator(match), score) if rule.validator else score


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Overlapping spans share the first one."""

    def build_redacted_text(
        sorted_spans: Column, max_ends: Column, text_bytes: Column
    ) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            gap = F.substring(
                text_bytes, max_ends[i] + 1, span["byte_start"] - max_ends[i]
            ).cast("string")
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(span["byte_start"] >= max_ends[i], F.concat(gap, placeholder))

        suffix = F.substring(
            text_bytes, F.element_at(max_ends, -1) + 1, F.length(text_bytes)
        ).cast("string")
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def replace_all(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(
            prefix_scan(sorted_spans["byte_end"], lambda a, b: F.greatest(a, b)), 0
        )
        redacted = let(
            max_ends,
            lambda ends: let(
                text.cast("binary"),
                lambda text_bytes: build_redacted_text(sorted_spans, ends, text_bytes),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    fields = "byte_start", "byte_end", "kind"
    byte_spans = F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    return let(F.sort_array(byte_spans), replace_all)


def find_pii(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and nulls. See :func:`detect_pii_spans`."""
    return docs.select(
        "doc_id",
        detect_pii_spans(F.col("text").cast("string"), rules, min_score).alias("spans"),
    )


def redact_pii(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_score: float = MIN_SCORE
) -> DataFrame:
    """Redact PII in ``text``, preserving all rows and other columns. Null text stays null."""
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", redact_spans(text, detect_pii_spans(text, rules, min_score))
    )
