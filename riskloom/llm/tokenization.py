"""Tokenize texts into token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.llm.batches import (
    WordCache,
    TokenizedTexts,
    map_words_cached,
    concat_bytes,
    lengths_to_offsets,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(128), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PUNCTUATION = '!"#$%&()*,./:;?-'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]{{0,4}})")
_PROBE_TEXT = f" It's  a\tprobe,\nof 12 Wörds \r\n {_LETTERS} {' '.join(f'Éa{sign}.' for sign in _PUNCTUATION)} "


@dataclass(frozen=True)
class TextEncoder:
    """Encodes texts as token ids in Spark tasks. ``version`` holds the vocabulary's file name and content hash.

    If the tokenizer encodes words independently, each distinct word is encoded once per Python worker and
    cached, which produces the same ids several times faster. Otherwise, whole texts are passed to the tokenizer.
    """

    version: str
    id_limit: int
    end_id: int
    by_word: bool
    _shared: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 1
    ) -> TextEncoder:
        """Load a vocabulary, by default from the ``TOKENIZER_DIR`` directory, and broadcast it to the executors."""
        vocabulary_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        content = vocabulary_path.read_bytes()
        vocabulary = _Vocabulary(content)
        by_word = vocabulary.text_ids([_PROBE_TEXT])[0] == b"".join(
            vocabulary.text_ids(_PROBE_TEXT.split())
        )
        version = f"{vocabulary_path.stem}-{hashlib.sha256(content).hexdigest()[:12]}"
        id_limit = 1 + max(end_id, *vocabulary.tokenizer.get_vocab().values())
        return cls(
            version,
            id_limit,
            end_id,
            by_word,
            spark.sparkContext.broadcast({"content": content}),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids and the offsets of each text.

        ``end_id`` is appended to every text. Null texts are treated as empty.
        """
        # Workers reuse broadcast values across tasks, so the parsed tokenizer and word cache stored here are reused too.
        state = self._shared.value
        if "vocabulary" not in state:
            vocabulary = _Vocabulary(state["content"])
            state.update(
                vocabulary=vocabulary,
                cache=WordCache(vocabulary.word_ids, pa.large_binary()),
            )
        if self.by_word:
            words = TokenizedTexts.of(texts)
            segments = state["cache"].of(words.distinct).take(words.codes)
            segment_offsets = words.offsets
        else:
            segments = pa.array(
                state["vocabulary"].text_ids(texts.fill_null("").to_pylist()),
                pa.large_binary(),
            )
            segment_offsets = np.arange(len(texts) + 1)
        offsets = lengths_to_offsets(pc.binary_length(segments).to_numpy() // 4)[
            segment_offsets
        ]
        ids = np.insert(
            np.frombuffer(concat_bytes(segments), np.uint32), offsets[1:], self.end_id
        )
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))


class _Vocabulary:
    """Wraps a parsed tokenizer and returns token ids as serialized uint32 arrays.

    Normalization and pre-tokenization dominate the cost of encoding a single word. The fast path precomputes their
    output for each Latin letter and passes words made of those letters directly to the subword model. It is enabled
    only if it matches the full tokenizer on a probe text containing all of those letters.
    """

    def __init__(self, content: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._endings: dict[str, bytes] = {}
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._shortcut = all(
            token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens
        )
        self._shortcut &= self.word_ids(_PROBE_TEXT.split()) == self.text_ids(
            _PROBE_TEXT.split()
        )

    def text_ids(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), 1024)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start : start + 1024], add_special_tokens=False
            )
        ]

    def word_ids(self, words: list[str]) -> list[bytes]:
        if not self._shortcut:
            return self.text_ids(words)
        tokenize = self.tokenizer.model.tokenize
        matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
        suffixes = list({match[2] for match in matches if match})
        suffix_ids = dict(
            zip(
                suffixes,
                map_words_cached(
                    self._endings, pa.array(suffixes, pa.string()), self.text_ids
                ),
            )
        )

        def encode_plain_word(letters: str, suffix: str) -> bytes:
            ids = array(
                "I",
                [token.id for token in tokenize(letters.translate(self._spellings))],
            )
            return ids.tobytes() + suffix_ids[suffix]

        fast_path_ids = [
            match and encode_plain_word(*match.groups()) for match in matches
        ]
        fallback_ids = iter(
            self.text_ids(
                [word for word, ids in zip(words, fast_path_ids) if ids is None]
            )
        )
        return [next(fallback_ids) if ids is None else ids for ids in fast_path_ids]

    def _spelling(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )
