"""Language identification with one interpolated Kneser-Ney character model per language (Chen and Goodman 1998).

Texts are lowercased, and each run of characters other than letters and marks is collapsed to one space. An n-gram is
bit-packed into an integer with its last symbol in the lowest bits, so a mask gives its suffix and a shift its context.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    shiftright,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from riskloom.functions.columns import require_columns
from riskloom.llm.batches import (
    Batches,
    select_id_and_text,
    concat_bytes,
    mixed,
    lengths_to_offsets,
    text_chunks,
)
from riskloom.llm.expressions import let
from riskloom.llm.storage import ScratchSpace, scratch_tables, stored
from riskloom.operators.frames import collect_bounded, union_all

UNDETERMINED = "und"

_SPACE = 1
_CHUNK_BYTES = 2 << 20
_PROBABILITIES_PER_BLOCK = 8 << 20
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-8, 7)]


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language models.

    Attributes:
        order: Characters per n-gram, from 2 to 5.
        calibration_folds: Number of hash-based folds. One is held out to calibrate scores and rejection thresholds.
            The final models are then refitted on all texts.
        rejection_rate: Target fraction of each language's held-out texts to reject as a poor fit for its model.
        most_entries: Broadcast threshold, in total n-grams. Larger models stay in a table and are joined with the
            texts' n-grams. Both strategies keep every n-gram and give the same predictions.
        most_languages: Maximum number of distinct labels. Exceeding it is treated as an input error.
    """

    order: int = 4
    calibration_folds: int = 10
    rejection_rate: float = 0.01
    most_entries: int = 2_000_000
    most_languages: int = 1000

    def __post_init__(self) -> None:
        if not 2 <= self.order <= 5:
            raise ValueError("order must be from 2 to 5")

    @property
    def bits(self) -> int:
        """Bits per symbol. Code points that do not fit wrap around and collide with other symbols."""
        return 63 // self.order


@dataclass(frozen=True)
class NgramLookup:
    """Lookup table from n-gram to value, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> NgramLookup:
        hashes = mixed(entries["gram"].to_numpy())
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], entries["value"].to_numpy()[sort_indices])

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(ngrams), default)
        query_hashes = mixed(ngrams)
        indices = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated n-gram model: ``P(c | h) = shares[h, c] + weights[h] * P(c | shorter h)``, with a uniform base."""

    shares: NgramLookup
    weights: NgramLookup

    def probabilities(
        self, ngrams: np.ndarray, settings: LanguageSettings
    ) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol."""
        probability = 1 / (2**settings.bits - 1)
        for order in range(1, settings.order + 1):
            suffix = ngrams & (2 ** (order * settings.bits) - 1)
            probability = (
                self.shares.get(suffix, 0.0)
                + self.weights.get(suffix >> settings.bits, 1.0) * probability
            )
        return probability


@dataclass(frozen=True)
class StoredModels:
    """Table-backed models that are too large to broadcast. Iterating yields the language ``names``, as for a dict.

    ``entries`` has one row per ``language`` index and ``gram``, with its ``share`` and its ``context``'s ``weight``.
    """

    names: list[str]
    entries: DataFrame

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def probabilities(self, ngrams: DataFrame, settings: LanguageSettings) -> DataFrame:
        """Return each distinct ``gram`` with the ``probabilities`` of its last symbol, one per language.

        N-grams are deduplicated at each order, which bounds skew: no join key has more rows than there are symbols.
        """

        def build_language_map(key: str, value: str) -> DataFrame:
            language_map = map_from_entries(collect_set(struct("language", value)))
            return self.entries.groupBy(key).agg(language_map.alias(value))

        def interpolate(lower_order_prob: Column, language: Column) -> Column:
            share, weight = (
                try_element_at(name, language.cast("bigint"))
                for name in ("share", "weight")
            )
            return (
                coalesce(share, lit(0.0))
                + coalesce(weight, lit(1.0)) * lower_order_prob
            )

        shares = build_language_map("gram", "share")
        weights = build_language_map("context", "weight")
        uniform = array_repeat(lit(1 / (2**settings.bits - 1)), len(self.names))
        probs_df = ngrams.sparkSession.range(1).select(
            col("id").alias("gram"), uniform.alias("probabilities")
        )
        for order in range(1, settings.order + 1):
            join_keys = {
                "suffix": _suffix(order - 1, settings),
                "context": shiftright("gram", settings.bits),
            }
            level_df = (
                ngrams.select(_suffix(order, settings))
                .distinct()
                .withColumns(join_keys)
            )
            level_df = level_df.join(shares, "gram", "left").join(
                weights, "context", "left"
            )
            level_df = level_df.join(
                probs_df.withColumnRenamed("gram", "suffix"), "suffix"
            )
            probs_df = level_df.select(
                "gram", transform("probabilities", interpolate).alias("probabilities")
            )
        return probs_df


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with per-language ``models``, rejection thresholds (``ceilings``) and a score scale (``sharpness``)."""

    settings: LanguageSettings
    models: dict[str, CharacterModel] | StoredModels
    ceilings: dict[str, float]
    sharpness: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for every input row.

        ``lang_pred`` is the language with the lowest cross-entropy in bits per character, the first name on ties.
        ``score`` is the calibrated probability that it is correct among the known languages. ``rejected`` is true if
        the cross-entropy exceeds that language's threshold. Null texts, texts without letters, and all texts when no
        models were trained are labelled ``und`` with score 0 and rejected. Other columns are ignored.
        """
        names = list(self.models)
        best_idx = array_position("entropies", array_min("entropies")).cast("int") - 1
        thresholds = lit(
            [self.ceilings.get(name, float("inf")) for name in names]
        ).cast("array<double>")
        return self.entropies(select_id_and_text(docs)).select(
            "doc_id",
            coalesce(
                F.get(lit(names).cast("array<string>"), best_idx), lit(UNDETERMINED)
            ).alias("lang_pred"),
            coalesce(
                exp(-_negative_log_posterior(array_min("entropies"), self.sharpness)),
                lit(0.0),
            ).alias("score"),
            array_min("entropies").alias("cross_entropy"),
            coalesce(
                array_min("entropies") > F.get(thresholds, best_idx), lit(True)
            ).alias("rejected"),
        )

    def entropies(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_symbols`` and per-model ``entropies``, which is null if the text has no letters."""
        new_columns = {
            "n_symbols": expr("CAST(NULL AS bigint)"),
            "entropies": expr("CAST(NULL AS array<double>)"),
        }
        compute = (
            _compute_entropies_by_join
            if isinstance(self.models, StoredModels)
            else _compute_entropies_by_broadcast
        )
        return compute(
            texts,
            self.models,
            self.settings,
            texts.drop("text").withColumns(new_columns).schema,
        )


def fit_language_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated."""
    require_columns(docs, ["text", "lang"], "documents")
    labelled_df = docs.select(col("lang").cast("string"), "text").dropna()
    languages = collect_bounded(
        labelled_df.select("lang").distinct(), settings.most_languages, "languages"
    )
    names = sorted(name for (name,) in languages)
    indexed_df = labelled_df.select(
        (array_position(lit(names).cast("array<string>"), col("lang")) - 1).alias(
            "language"
        ),
        (pmod(xxhash64("text"), lit(settings.calibration_folds)) == 0).alias(
            "calibrates"
        ),
        "text",
    )
    with scratch_tables(docs.sparkSession) as scratch:
        counts = scratch.keep(_count(indexed_df, settings))
        entries = scratch.keep(
            _estimate_kneser_ney(scratch, counts.filter("NOT calibrates"), settings)
        )
        uncalibrated = LanguageIdentifier(
            settings, _load_models(entries, names, settings), {}
        )
        held_out = scratch.keep(
            uncalibrated.entropies(indexed_df.filter("calibrates")).dropna()
        )
        models = _load_models(
            scratch.replace(entries, _estimate_kneser_ney(scratch, counts, settings)),
            names,
            settings,
        )
        if isinstance(models, StoredModels):
            models = replace(models, entries=stored(models.entries, "language-models"))
        return replace(_calibrate(uncalibrated, held_out), models=models)


def extract_character_ngrams(
    texts: pa.Array, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, each text's offsets into them, and whether each text has a letter."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        str(concat_bytes(padded), "utf-8").encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]

    frequencies = np.bincount(code_points)
    symbol_table = np.full(len(frequencies), _SPACE)
    is_letter = np.zeros(len(frequencies), dtype=bool)
    for code_point in np.flatnonzero(frequencies).tolist():
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        if category in "LM":
            symbol_table[code_point] = (
                _SPACE + 1 + ord(chr(code_point).lower()[0]) % (2**settings.bits - 2)
            )

    symbols = symbol_table[code_points]
    in_word = symbols != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    ngrams = symbols[keep_mask]
    lagged_symbols = ngrams.copy()
    for lag in range(1, settings.order):
        lagged_symbols = np.roll(lagged_symbols, 1)
        lagged_symbols[offsets[offsets < len(ngrams)]] = _SPACE
        ngrams |= lagged_symbols << (lag * settings.bits)
    return ngrams, offsets, np.logical_or.reduceat(is_letter[code_points], starts)


def _compute_entropies_by_broadcast(
    texts: DataFrame,
    models: dict[str, CharacterModel],
    settings: LanguageSettings,
    schema: StructType,
) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast(_as_arrays(models))

    def score_batches(batches: Batches) -> Batches:
        local_models = [
            CharacterModel(NgramLookup(*shares), NgramLookup(*weights))
            for shares, weights in broadcast.value
        ]
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            yield _compute_chunk_entropies(
                chunk,
                lambda ngrams: (
                    model.probabilities(ngrams, settings) for model in local_models
                ),
                settings,
            )

    return texts.mapInArrow(score_batches, schema)


def _compute_entropies_by_join(
    texts: DataFrame,
    models: StoredModels,
    settings: LanguageSettings,
    schema: StructType,
) -> DataFrame:
    """Score texts in blocks, each cogrouped with only its own n-gram probabilities. Blocks shrink with more languages."""
    num_languages = len(models.names)
    block_bytes = max(1, min(_CHUNK_BYTES, _PROBABILITIES_PER_BLOCK // num_languages))

    def split_into_blocks(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, block_bytes):
            arrays = {
                "rows": chunk.to_struct_array(),
                "grams": pc.unique(
                    extract_character_ngrams(chunk["text"], settings)[0]
                ),
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(arr)], arr)
                    for name, arr in arrays.items()
                }
            )

    def score_block(block: pa.Table, ngram_probs: pa.Table) -> pa.Table:
        def get_probabilities(ngrams: np.ndarray) -> np.ndarray:
            aligned_probs = ngram_probs["probabilities"].take(
                pc.index_in(ngrams, ngram_probs["gram"])
            )
            return (
                pc.list_flatten(aligned_probs).to_numpy().reshape(-1, num_languages).T
            )

        return pa.table(
            _compute_chunk_entropies(
                pa.RecordBatch.from_struct_array(block["rows"][0].values),
                get_probabilities,
                settings,
            )
        )

    with scratch_tables(texts.sparkSession) as scratch:
        block_schema = (
            StructType()
            .add("rows", ArrayType(texts.schema.toNullable()))
            .add("grams", ArrayType(LongType()))
        )
        blocks = scratch.keep(
            texts.mapInArrow(split_into_blocks, block_schema).withColumn(
                "block", monotonically_increasing_id()
            )
        )
        block_ngrams = blocks.select(
            col("block").alias("wanted_by"), explode("grams").alias("gram")
        )
        block_probs = block_ngrams.join(
            scratch.keep(models.probabilities(block_ngrams, settings)), "gram"
        )
        cogrouped = (
            blocks.drop("grams")
            .groupBy("block")
            .cogroup(block_probs.groupBy("wanted_by"))
        )
        return stored(
            cogrouped.applyInArrow(score_block, schema.toNullable()),
            "language-entropies",
        )


def _compute_chunk_entropies(
    chunk: pa.RecordBatch,
    get_probabilities: Callable[[np.ndarray], Iterable[np.ndarray]],
    settings: LanguageSettings,
) -> pa.RecordBatch:
    """Compute a chunk's cross-entropies. ``get_probabilities`` maps distinct n-grams to each model's probabilities."""
    ngrams, offsets, has_letter = extract_character_ngrams(chunk["text"], settings)
    encoded = pa.array(ngrams).dictionary_encode()
    lengths = np.diff(offsets)
    distinct_ngrams = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.int64)
    model_entropies = [
        np.add.reduceat(np.append((-np.log2(probs))[codes], 0), offsets[:-1])
        / np.maximum(lengths, 1)
        for probs in get_probabilities(distinct_ngrams)
    ]
    entropies = np.ascontiguousarray(
        np.reshape(model_entropies, (len(model_entropies), len(chunk))).T
    )
    rows = [
        row if is_scorable and model_entropies else None
        for row, is_scorable in zip(entropies, has_letter)
    ]
    result = chunk.drop_columns("text").append_column("n_symbols", pa.array(lengths))
    return result.append_column("entropies", pa.array(rows, pa.list_(pa.float64())))


def _as_arrays(models: dict[str, CharacterModel]) -> list:
    """Convert the models to plain arrays, which executors can deserialize without this package."""
    return [
        [(table.hashes, table.values) for table in (model.shares, model.weights)]
        for model in models.values()
    ]


def _count(texts: DataFrame, settings: LanguageSettings) -> DataFrame:
    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for group in (
                pa.table(batch)
                .group_by(["language", "calibrates"])
                .aggregate([])
                .to_pylist()
            ):
                group_rows = batch.filter(
                    pc.and_(
                        *[pc.equal(batch[name], value) for name, value in group.items()]
                    )
                )
                for chunk in text_chunks([group_rows], _CHUNK_BYTES):
                    ngrams, counts = pc.value_counts(
                        extract_character_ngrams(chunk["text"], settings)[0]
                    ).flatten()
                    keys = {
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(keys | {"gram": ngrams, "count": counts})

    partial_counts = texts.mapInArrow(
        count_ngrams, "language bigint, calibrates boolean, gram bigint, count bigint"
    )
    return partial_counts.groupBy("language", "calibrates", "gram").agg(
        F.sum("count").alias("count")
    )


def _suffix(order: int, settings: LanguageSettings) -> Column:
    return col("gram").bitwiseAND(2 ** (order * settings.bits) - 1).alias("gram")


def _estimate_kneser_ney(
    scratch: ScratchSpace, counts: DataFrame, settings: LanguageSettings
) -> DataFrame:
    """Estimate Kneser-Ney parameters with absolute discounting, using continuation counts for the lower orders."""
    levels = [
        counts.groupBy("language", "gram").agg(
            F.sum("count").alias("count"), lit(settings.order).alias("n")
        )
    ]
    for order in range(settings.order - 1, 0, -1):
        suffix = _suffix(order, settings)
        levels.append(
            levels[-1]
            .groupBy("language", suffix)
            .agg(count("*").alias("count"), lit(order).alias("n"))
        )
    ngrams = scratch.keep(
        union_all(levels).withColumn("context", shiftright("gram", settings.bits))
    )

    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = ngrams.groupBy("language", "n").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    totals = ngrams.groupBy("language", "context").agg(
        F.sum("count").alias("total"), count("*").alias("followers")
    )
    entries = ngrams.join(F.broadcast(discounts), ["language", "n"]).join(
        totals, ["language", "context"]
    )
    value_exprs = [
        "(count - discount) / total AS share",
        "discount * followers / total AS weight",
    ]
    return entries.selectExpr("language", "gram", "context", *value_exprs)


def _load_models(
    entries: DataFrame, names: list[str], settings: LanguageSettings
) -> dict[str, CharacterModel] | StoredModels:
    """Collect the entries into in-memory models if small enough to broadcast, otherwise keep them as a table."""
    if names and entries.count() > settings.most_entries:
        return StoredModels(names, entries)
    collected = entries.toArrow()

    def build_model(language: int) -> CharacterModel:
        lang_rows = collected.filter(pc.equal(collected["language"], language))
        shares = lang_rows.select(["gram", "share"])
        weights = lang_rows.group_by(["context", "weight"]).aggregate([])
        return CharacterModel(
            *[
                NgramLookup.of(table.rename_columns(["gram", "value"]))
                for table in (shares, weights)
            ]
        )

    return {name: build_model(language) for language, name in enumerate(names)}


def _calibrate(
    identifier: LanguageIdentifier, held_out: DataFrame
) -> LanguageIdentifier:
    """Set rejection thresholds to a quantile of held-out cross-entropy, and grid-search sharpness by log loss."""
    label_entropy = F.get("entropies", col("language").cast("int"))
    names = list(identifier.models)
    quantiles = held_out.groupBy("language").agg(
        percentile_approx(label_entropy, 1 - identifier.settings.rejection_rate)
    )
    losses = held_out.agg(
        *[
            avg(_negative_log_posterior(label_entropy, sharpness))
            for sharpness in _SHARPNESS_GRID
        ]
    ).first()
    sharpness = (
        identifier.sharpness
        if losses[0] is None
        else _SHARPNESS_GRID[int(np.argmin(losses))]
    )
    thresholds = {
        names[language]: threshold for language, threshold in quantiles.collect()
    }
    return replace(identifier, ceilings=thresholds, sharpness=sharpness)


def _negative_log_posterior(entropy: Column, sharpness: float) -> Column:
    """Return the negative log posterior of the language with this entropy. Logits scale with sqrt(text length)."""
    scale = sharpness * sqrt("n_symbols")

    def negative_log_softmax(min_entropy: Column) -> Column:
        sum_exp = aggregate(
            "entropies", lit(0.0), lambda acc, x: acc + exp(scale * (min_entropy - x))
        )
        return scale * (entropy - min_entropy) + log(sum_exp)

    return let(array_min("entropies"), negative_log_softmax)
