"""On-disk token id storage, with one zstandard frame per document and a shared compression dictionary.

A store is a folder containing:

* ``blocks``: Parquet, in ascending ``doc_id`` order. Each row holds consecutive documents: their concatenated
  ``frames``, the offset index (``doc_ids``, ``token_counts``, ``frame_ends``) and the ``dictionary_sha256``.
* ``starts``: the global token offset of each block.
* the receipt, a manifest written last: the dictionary, its hash, the id dtype and the tokenizer version.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from riskloom.llm.batches import (
    Batches,
    select_id_and_text,
    lengths_to_offsets,
    find_run_starts,
    text_chunks,
)
from riskloom.llm.tokenization import TextEncoder
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.location import Location
from riskloom.sources.workspace import resolve_output_folder

MAX_BROADCAST_BLOCKS = 2_000_000

_BLOCK_SCHEMA = """first_doc_id bigint, last_doc_id bigint, block_tokens bigint, dictionary_sha256 string,
    doc_ids array<bigint>, token_counts array<bigint>, frame_ends array<bigint>, frames binary"""


@dataclass(frozen=True)
class StoreSettings:
    """Compression settings for a token store.

    Attributes:
        dictionary_bytes: Size of the shared dictionary.
        sample_documents: Maximum number of documents, sampled by hash, used to train the dictionary.
        sample_characters: Longer texts contribute a slice of their token ids equivalent to this many characters,
            starting at a hashed offset anywhere in the document. Sampling affects only file size.
        level: The zstandard compression level.
        block_bytes: Frames are grouped into blocks of about this size.
    """

    dictionary_bytes: int = 112 << 10
    sample_documents: int = 2000
    sample_characters: int = 4000
    level: int = 3
    block_bytes: int = 256 << 10


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store."""

    folder: Location
    dictionary: bytes
    id_type: str
    tokenizer_version: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open the store at ``path``. Raises if the store is incomplete or its dictionary is corrupt."""
        folder = Location(spark, path)
        manifest = folder.read_receipt()
        if manifest is None:
            raise FileNotFoundError(f"{path} holds no finished token store")
        dictionary = base64.b64decode(manifest["dictionary"])
        if _sha256(dictionary) != manifest["dictionary_sha256"]:
            raise ValueError(f"the dictionary of {path} does not match its hash")
        return cls(
            folder, dictionary, manifest["id_type"], manifest["tokenizer_version"]
        )

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

        If ``doc_ids`` is given, files outside their range are skipped using Parquet statistics, and only the
        requested documents' frames are decompressed.
        """
        blocks = (self.folder / "blocks").read_table()
        starts = (self.folder / "starts").read_table()
        dictionary = self.dictionary
        id_type = self.id_type
        requested_ids = None if doc_ids is None else set(doc_ids)
        if requested_ids is not None:
            min_id = min(requested_ids, default=0)
            max_id = max(requested_ids, default=0)
            has_requested_id = arrays_overlap(
                "doc_ids", lit(sorted(requested_ids)).cast("array<bigint>")
            )
            blocks = blocks.filter(
                (col("last_doc_id") >= min_id)
                & (col("first_doc_id") <= max_id)
                & has_requested_id
            )

        def decompress(batches: Batches) -> Batches:
            codec = zstandard.ZstdDecompressor(_to_zstd_dictionary(dictionary))
            digest = _sha256(dictionary)
            for block in (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            ):
                if block["dictionary_sha256"] != digest:
                    raise ValueError(
                        f"block {block['block_id']} was written with another dictionary"
                    )
                indices = [
                    i
                    for i, doc_id in enumerate(block["doc_ids"])
                    if requested_ids is None or doc_id in requested_ids
                ]
                frames, frame_offsets = block["frames"], [0, *block["frame_ends"]]
                ids = [
                    np.frombuffer(
                        codec.decompress(
                            frames[frame_offsets[i] : frame_offsets[i + 1]]
                        ),
                        id_type,
                    )
                    for i in indices
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()).take(indices),
                        "start": block["start"]
                        + lengths_to_offsets(block["token_counts"])[indices],
                        "n_tokens": [len(doc_tokens) for doc_tokens in ids],
                        "ids": [
                            doc_tokens.astype("<u4").tobytes() for doc_tokens in ids
                        ],
                    }
                )

        starts = broadcast(starts) if starts.count() <= MAX_BROADCAST_BLOCKS else starts
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return blocks.join(starts, "block_id").mapInArrow(decompress, schema)


def write_token_store(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str | None = None,
    settings: StoreSettings = StoreSettings(),
) -> TokenStore:
    """Tokenize all documents into a new store. A completed store is never overwritten.

    Every input row is stored. Null ids sort first, and rows with the same id are ordered by a hash of their
    text. Null and empty texts are stored as a single EOS token. Empty input produces an empty store, and a corpus
    too small to train a dictionary on is compressed without one. Other columns are ignored.
    """
    folder = resolve_output_folder(docs.sparkSession, path, "token-store")
    if folder.read_receipt() is not None:
        raise FileExistsError(f"{folder.path} already holds a token store")
    texts = select_id_and_text(docs)
    id_type = "<u2" if encoder.id_limit <= 1 << 16 else "<u4"
    dictionary = _train_dictionary(texts, encoder, id_type, settings)

    blocks = _compress(_sort_by_doc_id(texts), encoder, id_type, dictionary, settings)
    blocks = (folder / "blocks").write_table(
        blocks.withColumn("block_id", monotonically_increasing_id())
    )
    end_offsets = with_running_totals(
        blocks.select("block_id", "block_tokens"),
        ["block_id"],
        {"end": col("block_tokens")},
    )
    (folder / "starts").write_table(
        end_offsets.select(
            "block_id", (col("end") - col("block_tokens")).alias("start")
        )
    )
    folder.write_receipt(
        {
            "dictionary": base64.b64encode(dictionary).decode(),
            "dictionary_sha256": _sha256(dictionary),
            "id_type": id_type,
            "tokenizer_version": encoder.version,
        }
    )
    return TokenStore.open(docs.sparkSession, folder.path)


def _sort_by_doc_id(texts: DataFrame) -> DataFrame:
    # The input partition id is only a tiebreaker, so range partitioning can split a long run of duplicate rows.
    keyed = texts.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = ["doc_id", "digest", "origin"]
    return (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _train_dictionary(
    texts: DataFrame, encoder: TextEncoder, id_type: str, settings: StoreSettings
) -> bytes:
    def sample_tokens(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            ids, offsets = encoder.encode(chunk["text"])
            lengths = pc.utf8_length(chunk["text"]).to_pylist()
            digests = chunk["digest"].to_pylist()
            slices = []
            for doc_tokens, length, digest in zip(
                np.split(ids, offsets[1:-1]), lengths, digests
            ):
                if length > settings.sample_characters:
                    # Wrap around so tokens at either end are sampled with the same probability as the rest.
                    doc_tokens = np.roll(doc_tokens, digest % len(doc_tokens))[
                        : math.ceil(
                            len(doc_tokens) * settings.sample_characters / length
                        )
                    ]
                slices.append(doc_tokens.astype(id_type).tobytes())
            yield pa.record_batch(
                {"lot": chunk["lot"], "ids": pa.array(slices, pa.binary())}
            )

    sample_key = xxhash64("doc_id", octet_length("text"))
    downsampled = texts.filter(
        pmod(sample_key, lit(max(1, texts.count() // (2 * settings.sample_documents))))
        == 0
    )
    sample = downsampled.select(
        sample_key.alias("lot"), xxhash64("doc_id", "text").alias("digest"), "text"
    )
    sample = (
        sample.mapInArrow(sample_tokens, "lot bigint, ids binary")
        .orderBy("lot", "ids")
        .limit(settings.sample_documents)
    )
    serialized = sample.toArrow()["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes, serialized, level=settings.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compress(
    texts: DataFrame,
    encoder: TextEncoder,
    id_type: str,
    dictionary: bytes,
    settings: StoreSettings,
) -> DataFrame:
    digest = _sha256(dictionary)

    def compress(batches: Batches) -> Batches:
        codec = zstandard.ZstdCompressor(
            settings.level, _to_zstd_dictionary(dictionary), write_checksum=True
        )
        for chunk in text_chunks(batches):
            ids, offsets = encoder.encode(chunk["text"])
            frames = [
                codec.compress(ids[start:stop].astype(id_type).tobytes())
                for start, stop in pairwise(offsets)
            ]
            frame_offsets = lengths_to_offsets([len(frame) for frame in frames])
            for first, stop in pairwise(
                [
                    *find_run_starts(frame_offsets[:-1] // settings.block_bytes),
                    len(frames),
                ]
            ):
                doc_ids = chunk["doc_id"][first:stop]
                yield pa.record_batch(
                    {
                        "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
                        "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
                        "block_tokens": [offsets[stop] - offsets[first]],
                        "dictionary_sha256": [digest],
                        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                        "token_counts": [np.diff(offsets[first : stop + 1])],
                        "frame_ends": [
                            frame_offsets[first + 1 : stop + 1] - frame_offsets[first]
                        ],
                        "frames": [b"".join(frames[first:stop])],
                    }
                )

    return texts.mapInArrow(compress, _BLOCK_SCHEMA)


def _to_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _sha256(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()
