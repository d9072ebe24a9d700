"""Toxicity scoring with a string-kernel support vector machine (SVM) that is robust to obfuscated insults.

Labels apply to sentences or whole documents, but toxicity comes from only a few words. Each text is therefore
treated as a bag of words and scored by its most toxic ones (multiple-instance learning, Andrews et al. 2002). The
most indicative words of each toxic text are the positive examples, and words from clean texts are the negatives.

Words are lowercased and stripped of punctuation (``i.d.i.o.t``), and runs of single letters are also joined into an
extra word (``i d i o t``). The kernel handles inserted letters and digits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    lit,
    log,
    row_number,
    substring,
    when,
    xxhash64,
    zip_with,
)

from riskloom.functions.arrays import to_lists, to_matrix
from riskloom.functions.columns import require_columns
from riskloom.llm.batches import (
    Batches,
    WordCache,
    TokenizedTexts,
    offsets_to_parent_indices,
    find_run_starts,
    text_chunks,
)
from riskloom.llm.calibration import fit_platt_scaling
from riskloom.llm.storage import ScratchSpace, scratch_tables
from riskloom.llm.string_kernel import KernelMachine, SubsequenceKernel

REJECTION_THRESHOLD = 0.3

_MAX_STRING_LENGTH = 24
_STEM_LENGTH = 4
_MIN_SPELLED_LETTERS = 3
_MIN_MARGIN = -10.0
_NUM_TOP_MARGINS = 3
# Minimum ratio of a candidate word's relative document frequency in toxic texts to that in clean texts.
_MIN_LIFT = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Attributes:
        most_texts: Maximum number of labeled texts to train on, sampled by hash. All texts are scored in full.
        most_words: Maximum number of toxic words to train on, and of clean words to add per pass.
        landmarks: Size of the Nyström basis: the most frequent toxic words and the most similar clean words.
        mining_passes: Number of hard negative mining passes. Each adds the top-scoring clean words and refits the SVM.
        least_evidence: Minimum likelihood-ratio statistic for a word to count as toxic; 10.83 is p = 0.001.
        decay: Factor applied to a subsequence's weight for each skipped character.
        cost: SVM penalty for misclassifying a word.
        disguises: Number of augmented copies of each toxic word, each with one inserted character.
    """

    most_texts: int = 20_000
    most_words: int = 1500
    landmarks: int = 640
    mining_passes: int = 3
    least_evidence: float = 10.83
    decay: float = 0.7
    cost: float = 30.0
    disguises: int = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (None if no toxic words were found) and a logistic calibration from text features to scores."""

    machine: KernelMachine | None
    intercept: float
    slopes: tuple[float, ...] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the calibrated probability that the text is toxic, for every input row.

        Null, empty and wordless texts are scored like any text with no suspicious words. Other columns are ignored.
        """
        require_columns(docs, ["doc_id", "text"], "documents")
        return docs.select("doc_id", self.score_of(col("text")).alias("score"))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = REJECTION_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.score_of(col("text")) < threshold)

    def score_of(self, text: Column) -> Column:
        """Return the toxicity score as a column expression. No shuffle is required."""
        if self.machine is None:
            return 1 / (1 + exp(lit(-self.intercept)))
        terms = zip_with(
            _extract_text_features(self.machine, text),
            lit(list(self.slopes)),
            lambda value, slope: value * slope,
        )
        return 1 / (
            1
            + exp(-aggregate(terms, lit(self.intercept), lambda acc, term: acc + term))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on sentences or documents (``doc_id, text``) with ``labels`` for a subset (``doc_id, toxic``, 0 or 1).

    Rows with a null id, text or label are dropped. Texts are deduplicated, and an id with both labels counts as toxic.
    If no word discriminates the toxic texts, e.g. with a single class, the model scores every text with the smoothed
    base rate. With no labeled texts, that score is close to 0.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(labels, ["doc_id", "toxic"], "labels")
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic"))
    )
    sampled_labels = (
        doc_labels.toDF("doc_id", "toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(settings.most_texts)
    )
    labeled_docs = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    with scratch_tables(docs.sparkSession) as scratch:
        texts = scratch.keep(
            labeled_docs.select(
                xxhash64("text", "toxic").alias("bag"), "toxic", "text"
            ).distinct()
        )
        n_clean, n_toxic = texts.agg(count_if(~col("toxic")), count_if("toxic")).first()
        base_rate_model = ToxicityModel(
            None, math.log((n_toxic + 0.01) / (n_clean + 1))
        )
        if not n_clean or not n_toxic:
            return base_rate_model
        bags = scratch.keep(_build_bags_of_words(texts))
        word_stats, stem_stats = (
            scratch.keep(_compute_likelihood_ratios(bags, key, n_clean, n_toxic))
            for key in ("word", "stem")
        )
        toxic_words = _select_toxic_words(
            scratch, bags, word_stats, stem_stats, settings
        )
        if not toxic_words:
            return base_rate_model
        svm = _fit_kernel_machine(
            toxic_words, word_stats.filter("evidence IS NULL"), settings
        )
        calibration_data = texts.select(
            _extract_text_features(svm, col("text")), "toxic"
        ).toArrow()
    features = to_matrix(calibration_data[0].combine_chunks(), _NUM_TOP_MARGINS + 1)
    intercept, *slopes = fit_platt_scaling(calibration_data[1].to_numpy(), *features.T)
    return ToxicityModel(svm, intercept, tuple(slopes))


def extract_normalized_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct normalized words, plus the word index and text index of each occurrence."""
    words = TokenizedTexts.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pN]+", ""
    )
    codes, text_indices = words.codes, offsets_to_parent_indices(words.offsets)
    lengths = pc.utf8_length(normalized).to_numpy()[codes]

    letter_indices = np.flatnonzero(lengths == 1)
    bounds = np.append(
        find_run_starts(
            letter_indices - np.arange(len(letter_indices)),
            text_indices[letter_indices],
        ),
        len(letter_indices),
    )
    runs = np.flatnonzero(np.diff(bounds) >= _MIN_SPELLED_LETTERS)
    joined_words = [
        "".join(
            normalized.take(
                codes[letter_indices[bounds[run] : bounds[run + 1]]]
            ).to_pylist()
        )
        for run in runs
    ]
    encoded = pa.concat_arrays(
        [normalized, pa.array(joined_words, normalized.type)]
    ).dictionary_encode()
    codes = np.concatenate([codes[lengths > 0], len(normalized) + np.arange(len(runs))])
    text_indices = np.concatenate(
        [text_indices[lengths > 0], text_indices[letter_indices[bounds[runs]]]]
    )
    return encoded.dictionary, encoded.indices.to_numpy()[codes], text_indices


def _split_long_word(word: str) -> list[str]:
    """Split a long word into overlapping substrings for the kernel. Short words are kept whole."""
    step = _MAX_STRING_LENGTH // 2
    return [
        word[start : start + _MAX_STRING_LENGTH]
        for start in range(0, max(len(word) - step, bool(word)), step)
    ]


def _compute_word_margins(svm: KernelMachine, words: list[str]) -> list[float]:
    substrings_by_word = [
        [word] if 0 < len(word) <= _MAX_STRING_LENGTH else _split_long_word(word)
        for word in words
    ]
    word_indices = np.repeat(
        np.arange(len(words)), [len(strings) for strings in substrings_by_word]
    )
    margins = np.full(len(words), _MIN_MARGIN)
    np.maximum.at(
        margins,
        word_indices,
        svm.margins([string for strings in substrings_by_word for string in strings]),
    )
    return margins.tolist()


def _margin_column(svm: KernelMachine, word: Column) -> Column:
    def compute_margins(words: pa.Array) -> pa.Array:
        return pa.array(svm.margins(words.to_numpy(zero_copy_only=False)))

    return arrow_udf(compute_margins, "double")(word)


def _extract_text_features(svm: KernelMachine, text: Column) -> Column:
    """Return each text's top three word margins, clipped to [-1, 1], and its log length.

    These features let the calibration distinguish repeated abuse from one ambiguous word in a long text. Each task
    evaluates the kernel once per distinct word.
    """
    cache = WordCache(
        lambda new_words: _compute_word_margins(svm, new_words), pa.float64()
    )

    def featurize_chunk(texts: pa.Array) -> np.ndarray:
        distinct_words, codes, text_indices = extract_normalized_words(texts)
        margins = cache.of(distinct_words).to_numpy()[codes]
        candidates = np.flatnonzero(margins > -1)
        candidates = candidates[
            np.lexsort([-margins[candidates], text_indices[candidates]])
        ]
        rank = np.arange(len(candidates)) - np.searchsorted(
            text_indices[candidates], text_indices[candidates]
        )
        is_top = rank < _NUM_TOP_MARGINS
        top_margins = np.full((len(texts), _NUM_TOP_MARGINS), -1.0)
        top_margins[text_indices[candidates[is_top]], rank[is_top]] = np.minimum(
            margins[candidates[is_top]], 1
        )
        return np.column_stack(
            [top_margins, np.log(np.bincount(text_indices, minlength=len(texts)) + 10)]
        )

    def featurize(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        return to_lists(np.vstack([featurize_chunk(chunk["text"]) for chunk in chunks]))

    return arrow_udf(featurize, "array<double>")(text)


def _build_bags_of_words(texts: DataFrame) -> DataFrame:
    """Return ``bag, toxic, word, stem`` rows for each text's distinct words, splitting long words into substrings."""

    def explode_words(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            distinct_words, codes, text_indices = extract_normalized_words(
                chunk["text"]
            )
            pairs = np.sort(text_indices << 32 | codes)
            pairs = pairs[find_run_starts(pairs)]
            substrings = pa.array(
                map(_split_long_word, distinct_words.to_numpy(zero_copy_only=False)),
                pa.list_(pa.string()),
            )
            substrings = substrings.take(pairs & 0xFFFFFFFF)
            bags = chunk.select(["bag", "toxic"]).take(
                np.repeat(pairs >> 32, substrings.value_lengths().to_numpy())
            )
            yield bags.append_column("word", substrings.flatten())

    bags = texts.mapInArrow(explode_words, "bag bigint, toxic boolean, word string")
    return bags.withColumn("stem", substring("word", 1, _STEM_LENGTH))


def _compute_likelihood_ratios(
    bags: DataFrame, key: str, n_clean: int, n_toxic: int
) -> DataFrame:
    """Return each key's ``clean`` text count and likelihood-ratio statistic (``evidence``, null below the minimum lift)."""
    deduplicated = (
        bags if key == "word" else bags.select("bag", "toxic", key).distinct()
    )
    counts = deduplicated.groupBy(key).agg(
        count_if(~col("toxic")).alias("clean"), count_if("toxic").alias("toxic")
    )
    pooled_rate = (col("clean") + col("toxic")) / (n_clean + n_toxic)
    clean_term, toxic_term = (
        coalesce(2 * col(label) * log(col(label) / (pooled_rate * n_texts)), lit(0.0))
        for label, n_texts in (("clean", n_clean), ("toxic", n_toxic))
    )
    is_candidate = col("toxic") / n_toxic >= _MIN_LIFT * col("clean") / n_clean
    return counts.select(
        key, "clean", when(is_candidate, clean_term + toxic_term).alias("evidence")
    )


def _select_toxic_words(
    scratch: ScratchSpace,
    bags: DataFrame,
    word_stats: DataFrame,
    stem_stats: DataFrame,
    settings: ToxicitySettings,
) -> list[str]:
    """Select each toxic text's top words by likelihood ratio and rank them by how often they are selected.

    A word uses its stem's statistic when that is higher, so rare variants can still qualify.
    """
    word_evidence = word_stats.dropna().selectExpr(
        "word", f"left(word, {_STEM_LENGTH}) AS stem", "evidence AS own"
    )
    candidates = word_evidence.join(stem_stats, "stem").selectExpr(
        "word", "own", "greatest(own, evidence) AS evidence"
    )
    candidates = scratch.keep(
        candidates.filter(col("evidence") >= settings.least_evidence)
    )
    rank = row_number().over(
        Window.partitionBy("bag").orderBy(desc("evidence"), desc("own"), "word")
    )
    selected = (
        bags.filter("toxic")
        .join(candidates, "word")
        .withColumn("place", rank)
        .filter(f"place <= {_NUM_TOP_MARGINS}")
    )
    return _select_top_words(selected.groupBy("word").count(), col("count"), settings)


def _select_top_words(
    words: DataFrame, score: Column, settings: ToxicitySettings
) -> list[str]:
    ranked = words.select("word", score.alias("merit")).orderBy(desc("merit"), "word")
    return [word for word, _ in ranked.limit(settings.most_words).collect()]


def _fit_kernel_machine(
    toxic_words: list[str], clean_words: DataFrame, settings: ToxicitySettings
) -> KernelMachine:
    """Fit the SVM against the most frequent clean words, then refit with hard negatives mined from all clean words."""
    kernel = SubsequenceKernel(settings.decay)
    rng = np.random.default_rng(0)
    augmented_words = [
        word[:pos] + rng.choice([word[pos - 1], *"0123456789x"]) + word[pos:]
        for word in toxic_words
        for pos in rng.integers(1, max(2, len(word)), settings.disguises).tolist()
    ]

    def fit(negatives: list[str], landmark_candidates: list[str]) -> KernelMachine:
        landmarks = (toxic_words[: settings.landmarks // 2] + landmark_candidates)[
            : settings.landmarks
        ]
        sizes = [len(toxic_words), len(augmented_words), len(negatives)]
        costs = settings.cost * np.repeat(
            [1, 1 / max(1, settings.disguises), -1], sizes
        )
        return KernelMachine.fit(
            kernel, landmarks, toxic_words + augmented_words + negatives, costs
        )

    negatives = _select_top_words(clean_words, col("clean"), settings)
    svm = fit(negatives, negatives)
    for _ in range(settings.mining_passes):
        hard_negatives = _select_top_words(
            clean_words, F.round(_margin_column(svm, col("word")), 4), settings
        )
        negatives = sorted({*negatives, *hard_negatives})
        similarity = kernel.gram(negatives, toxic_words[: settings.landmarks // 2]).max(
            axis=1
        )
        svm = fit(
            negatives, [negatives[i] for i in np.argsort(-similarity, kind="stable")]
        )
    return svm
