"""Regex generators for candidate PII spans, and the features used to classify the candidates.

The patterns use possessive quantifiers and match only from the start of a run, so they take linear time and constant
recursion depth, even on a million consecutive digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from riskloom.llm.expressions import TEXT_KEY, let, text_key

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARACTERS = 32
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT_PATTERN = r" ?[(\[{<](?i:at)[)\]}>] ?| @ | (?i:at) |@"
_DOT_PATTERN = r" ?[(\[{<](?i:dot)[)\]}>] ?| (?i:dot) |\."

# Keywords that typically precede each kind of PII. Those under "other" precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "ipv6", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "other": (
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "ref",
        "total",
        "id",
        "ticket",
        "build",
        "sku",
    ),
}


def extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a non-empty digit string, modulo 10. It is 0 for a valid number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _is_card(span: Column) -> Column:
    return length(extract_digits(span)).between(14, 19) & (
        luhn_remainder(extract_digits(span)) == 0
    )


def _is_ip_address(span: Column) -> Column:
    return forall(split(span, r"\."), lambda octet: octet.rlike(f"^{_OCTET_PATTERN}$"))


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of ``pattern`` in texts that pass the ``clue`` prefilter.

    Matches that pass ``certain`` have a standard format and are always redacted. The classifier scores the rest.
    """

    kind: str
    clue: str
    pattern: str
    certain: Callable[[Column], Column] = lambda _: lit(False)


GENERATORS = (
    CandidateGenerator(
        "email",
        "has_at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    CandidateGenerator("card", "has_digit", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: length(extract_digits(span)).between(10, 15),
    ),
    # Email addresses that spell out "at" and "dot" or use any alphabet.
    CandidateGenerator(
        "email",
        "has_at",
        rf"(?<![\pL\pN._%+-])[\pL\pN._%+-]++(?:{_AT_PATTERN})[\pL\pN-]++(?:(?:{_DOT_PATTERN})[\pL\pN-]++)++",
    ),
    # Colon-separated hexadecimal groups, as in IPv6.
    CandidateGenerator(
        "ip",
        "has_colon",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::{1,2}+[0-9A-Fa-f]{1,4}+){2,}+",
    ),
    # Groups of four digits, including within longer sequences of numbers.
    CandidateGenerator(
        "card",
        "has_digit",
        r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{4}){2}[ ./-]?[0-9]{1,7}+(?![0-9])",
    ),
    # Arbitrary digit groups, as in national phone numbers.
    CandidateGenerator(
        "phone", "has_digit", r"[+(]?+[0-9]++(?:(?:\) ?|[ ./-]\(?)[0-9]++)*+"
    ),
)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each candidate's text key, ``generator``, ``kind``, ``start``, ``end``, ``certain`` and context.

    Offsets are in code points, and ``end`` is exclusive. Spark's regex functions do not return match offsets, so they
    are computed as running sums of the match and gap lengths. Only the candidates are shuffled.
    """
    prefilters = {
        "has_at": col("text").rlike(r"@|[(\[{<](?i:at)[)\]}>]| (?i:dot) "),
        "has_digit": col("text").rlike("[0-9]"),
        "has_colon": col("text").contains(":"),
    }
    texts = docs.select(
        *text_key(),
        "text",
        inline(array(struct(*[c.alias(n) for n, c in prefilters.items()]))),
    )
    match_arrays = [
        when(col(generator.clue), _extract_matches(generator.pattern))
        for generator in GENERATORS
    ]
    by_generator = texts.select(
        *TEXT_KEY, posexplode(array(*match_arrays)).alias("generator", "matches")
    )
    matches = by_generator.select(
        *TEXT_KEY, "generator", posexplode("matches").alias("ordinal", "match")
    )
    matches = matches.select(*TEXT_KEY, "generator", "ordinal", "match.*").distinct()

    window = (
        Window.partitionBy(*TEXT_KEY, "generator")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_certain = lit(False)
    for index, generator in enumerate(GENERATORS):
        is_certain = when(
            col("generator") == index, generator.certain(col("span"))
        ).otherwise(is_certain)
    return matches.withColumn(
        "end", F.sum(col("gap") + length("span")).over(window).cast("int")
    ).withColumns(
        {
            "start": col("end") - length("span"),
            "kind": lit([KINDS.index(generator.kind) for generator in GENERATORS])[
                col("generator")
            ],
            "certain": is_certain,
        }
    )


def span_features() -> dict[str, Column]:
    """Return numeric feature columns describing a candidate's format and context."""
    span = col("span")
    before = col("before")
    after = col("after")
    digits = extract_digits(col("span"))
    group_lengths = transform(
        regexp_extract_all(span, lit("[0-9]+"), 0), lambda group: length(group)
    )
    separators = {
        "spaces": " ",
        "dots": r"\.",
        "dashes": "-",
        "slashes": "/",
        "colons": ":",
        "brackets": r"[(\[{<]",
    }
    features = {
        **{
            f"generator_{index}": col("generator") == index
            for index in range(len(GENERATORS))
        },
        **{
            name: regexp_count(span, lit(pattern))
            for name, pattern in separators.items()
        },
        "characters": length(span),
        "digits": length(digits),
        "groups": size(group_lengths),
        "first_group": try_element_at(group_lengths, lit(1)),
        "last_group": try_element_at(group_lengths, lit(-1)),
        "shortest_group": array_min(group_lengths),
        "passes_luhn": length(digits).between(12, 19) & (luhn_remainder(digits) == 0),
        "has_trunk_prefix": span.rlike(r"^(?:\+|\(?0)"),
        "is_date": span.rlike(
            r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?!\d)"
        ),
        "has_at_sign": span.contains("@"),
        "spells_dot": span.rlike(r"(?i)\bdot\b"),
        "elides_zeros": span.contains("::"),
        "glued_before": before.rlike(r"[\pL\pN#$€£/_-]\z"),
        "glued_after": after.rlike(r"^(?:[\pL\pN%/_]|[.,:-]\pN)"),
        **{
            f"{kind}_cue": lower(before).rlike(
                rf"(?<!\pL)(?:{'|'.join(keywords)})(?!\pL)\PN{{0,14}}\z"
            )
            for kind, keywords in CONTEXT_KEYWORDS.items()
        },
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _extract_matches(pattern: str) -> Column:
    """Return each match as ``span``, with the preceding ``gap`` length and the context ``before`` and ``after`` it."""

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all("text", lit(pattern), 0),
            lambda span, i: struct(
                span.alias("span"),
                length(gaps[i]).alias("gap"),
                right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(2)).alias("after"),
            ),
        )

    return let(split("text", pattern), build_match_structs)
