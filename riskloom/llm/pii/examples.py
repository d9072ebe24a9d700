"""Synthetic labelled training data: generated PII values and hard negatives embedded in corpus passages."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    greatest,
    length,
    lit,
    ltrim,
    pmod,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from riskloom.functions.arrays import string_array
from riskloom.llm.expressions import let
from riskloom.llm.pii.candidates import CONTEXT_KEYWORDS, extract_digits, luhn_remainder

# Templates by kind. '#' is a digit, 'N' a digit from 2 to 9, 'H' a hex digit, 'L' a letter, and '=' and '!' are
# a valid and an invalid Luhn check digit. A leading '?' marks a template that is ambiguous without a context keyword.
FORMATS = {
    "email": (
        "LLLLL [at] LLLLLL [dot] com",
        "LLL.LLLLLL(at)LLLLL.de",
        "LLLL## at LLLLLLL dot org",
        "LLLLLL @ LLLLL.fr",
        "LLéLL@LLLLüL.es",
        "L.LLLLLL {at} LLL.LLLLL.net",
    ),
    "ip": (
        "2HHH:HHH:HHHH:HH:HHHH:HHHH:HHH:HHHH",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "2HHH:HHH::HHHH:HH",
        "fe80::HHHH:HHHH:HHHH:HHHH",
        "2HHH:HHH::H",
    ),
    "card": (
        "4###.####.####.###=",
        "5###/####/####/###=",
        "5### #### #### ###=",
        "4###-####-####-###=",
        "4##############=",
        "?4###########=",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "0N##/#######",
        "0N### ######",
        "+N# ### ###",
        "+N# N# ########",
        "?N#########",
        "?N##-####",
        "?N## ### ###",
    ),
    "other": (
        "#",
        "##",
        "19##",
        "#.#",
        "#.##.#",
        "N##.##",
        "N#####",
        "N## ###",
        "N ### ###",
        "N## ### ###",
        "N##-####",
        "19##-20##",
        "20##-0N-1#",
        "0N.0N.19##",
        "1#/0N/20##",
        "20##-0N-2# 1#",
        "1#:3#:4#",
        "HH:HH:HH",
        "# ## ## # ## ###",
        "#.#####",
        "N#.#.N###.###",
        "N#########",
        "16########",
        "16###########",
        "978-#-###-#####-#",
        "978##########",
        "N##############!",
        "N###-####-####-###!",
        "N### #### #### ###!",
        "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "LL0#########LL",
        "LL####-0#####",
        "LLLLL at LLLLLL.com",
        "LLLL at LLL.LLLLL",
    ),
}

_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "N": "23456789",
    "H": "0123456789abcdef",
    "L": "abcdefghijklmnopqrstuvwxyz",
}
_DRAWS_PER_PASSAGE = 4


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, hosts: int = 500, host_characters: int = 60
) -> DataFrame:
    """Generate ``count`` rows of ``doc_id, text, spans``, each with one synthetic PII or non-PII value in context.

    The context comes from up to ``hosts`` distinct passages of ``host_characters`` characters, sampled from anywhere
    in the documents. Digits and symbols are stripped from them, since real PII would otherwise be learned as a
    negative. Precision measured on these examples therefore applies to synthetic values only. About half of the
    values follow a context keyword.
    """
    if hosts < 1 or host_characters < 1:
        raise ValueError("hosts and host_characters must be at least 1")
    passages = string_array(_sample_passages(docs, hosts, host_characters) or [""])

    def choose_by_hash(options: list | Column, salt: Column | str) -> Column:
        options = lit(options)
        return get(options, pmod(F.hash("id", lit(salt)), size(options)))

    formats = [
        (kind, template)
        for kind, templates in FORMATS.items()
        for template in templates
    ]
    keywords = create_map(
        *[
            lit(entry)
            for kind, words in CONTEXT_KEYWORDS.items()
            for entry in (kind, string_array(words))
        ]
    )
    alphabets = create_map(
        *[
            lit(entry)
            for symbol, chars in _PLACEHOLDER_ALPHABETS.items()
            for entry in (symbol, string_array(chars))
        ]
    )
    kind, template = (
        choose_by_hash(string_array(column), "format") for column in zip(*formats)
    )
    examples = docs.sparkSession.range(count, numPartitions=4).select(
        "id", kind.alias("kind"), template.alias("layout")
    )

    symbols = split(ltrim("layout", lit("?")), "")
    chars = transform(
        symbols,
        lambda symbol, i: coalesce(
            choose_by_hash(try_element_at(alphabets, symbol), i), symbol
        ),
    )
    has_keyword = col("layout").startswith("?") | choose_by_hash(
        [True, False], "announced"
    )
    keyword = when(
        has_keyword,
        concat(
            choose_by_hash(keywords[col("kind")], "cue"),
            choose_by_hash([": ", " ", " is ", ". "], "link"),
        ),
    )
    examples = examples.select(
        "id",
        "kind",
        concat(
            choose_by_hash(passages, "before"), lit(" "), coalesce(keyword, lit(""))
        ).alias("lead"),
        let(array_join(chars, ""), _with_check_digit).alias("value"),
    )
    start = length("lead")
    span = struct(
        col("kind"), start.alias("start"), (start + length("value")).alias("end")
    )
    return examples.select(
        col("id").alias("doc_id"),
        concat(
            "lead",
            "value",
            choose_by_hash([" ", ". ", ", ", "\n"], "stop"),
            choose_by_hash(passages, "after"),
        ).alias("text"),
        F.filter(array(span), lambda s: s.kind != "other").alias("spans"),
    )


def _sample_passages(docs: DataFrame, count: int, passage_length: int) -> list[str]:
    """Sample up to ``count`` distinct passages at hashed offsets, taking more per text if there are few distinct texts."""
    texts = docs.select("text").filter(col("text") != "")
    target_samples = _DRAWS_PER_PASSAGE * count
    samples_per_text = math.ceil(
        target_samples
        / max(
            1, texts.select(xxhash64("text")).distinct().limit(target_samples).count()
        )
    )
    num_offsets = greatest(length("text") - passage_length + 1, lit(1))
    texts = texts.select(
        "text", xxhash64("text").alias("digest"), num_offsets.alias("places")
    )

    def extract_passage(sample_index: Column) -> Column:
        start = pmod(xxhash64("digest", sample_index), col("places")).cast("int") + 1
        return regexp_replace(
            substring("text", start, lit(passage_length)), r"[^\pL ,]+", " "
        )

    passages = texts.select(
        explode(
            transform(sequence(lit(1), lit(samples_per_text)), extract_passage)
        ).alias("prose")
    )
    return [
        row["prose"]
        for row in passages.distinct()
        .orderBy(xxhash64("prose"), "prose")
        .limit(count)
        .collect()
    ]


def _with_check_digit(value: Column) -> Column:
    check_digit = 10 - luhn_remainder(concat(extract_digits(value), lit("0")))
    return regexp_replace(
        value,
        lit("[=!]"),
        ((check_digit + value.endswith("!").cast("int")) % 10).cast("string"),
    )
