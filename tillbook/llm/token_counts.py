"""Per-document token counting without materializing the documents' token ids.

Each text is split into pre-tokens at boundaries that no vocabulary piece crosses: before a run of spaces
and around a newline. Its token count is therefore the sum of frequency times piece count over its distinct
pre-tokens. The tokenizer encodes each distinct pre-token in the corpus once, and the piece counts are
joined to the per-document frequencies block by block.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillbook.errors import InvalidParameter
from tillbook.llm.arrays import chunks, flatten_to_bytes, hash_bytes
from tillbook.llm.blocks import (
    BLOCK_BYTES,
    KeyCounts,
    LookupSpec,
    unpack_lookup_results,
    iter_blocks,
    pack_numbers,
    materialize_blocks,
    unpack_numbers,
    with_lookup_results,
)
from tillbook.llm.columns import encode_utf8

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_SPACE_MARK = "▁"
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_ENCODE_BATCH_SIZE = 20_000


def _load_model(path: str) -> bytes:
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if (
        file.suffix != ".model"
        or not file.is_file()
        or file.stat().st_size > MAX_MODEL_BYTES
    ):
        raise InvalidParameter(
            f"{file} is not a SentencePiece model of at most {MAX_MODEL_BYTES} bytes"
        )
    model = file.read_bytes()
    tokenizer = SentencePieceProcessor(model_proto=model)
    ids = list(range(len(tokenizer)))
    cross_boundary_pattern = re.compile(
        f"[^{_SPACE_MARK}]{_SPACE_MARK}|.\n|\n.", re.DOTALL
    )
    if any(map(cross_boundary_pattern.search, tokenizer.id_to_piece(ids))) or not any(
        map(tokenizer.is_byte, ids)
    ):
        raise InvalidParameter(
            f"{file} lacks byte fallback or has pieces that span words, so counts would not add up"
        )
    return model


def _pre_tokenize(
    texts: pa.Array, tokenizer: SentencePieceProcessor
) -> tuple[pa.Array, np.ndarray]:
    """Normalize the texts with the tokenizer, and return all pre-tokens and the pre-token count per text."""
    normalized = (
        tokenizer.normalize(text).replace(_SPACE_MARK.encode(), b" ") if text else b""
        for text in texts.to_pylist()
    )
    data, offsets = flatten_to_bytes(pa.array(normalized, pa.large_binary()))
    byte_values = np.frombuffer(data, np.uint8)
    is_space = byte_values == ord(" ")
    is_newline = byte_values == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return pre_tokens, np.diff(np.searchsorted(bounds, offsets))


def _hash_pre_tokens(pre_tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(pre_tokens)
    return hash_bytes(data, offsets[:-1], offsets[1:])


def _pack_strings(strings: pa.Array) -> bytes:
    empty = pa.scalar(b"", strings.type)
    separator = pa.scalar(_SEPARATOR, strings.type)
    return zstandard.compress(
        flatten_to_bytes(pc.binary_join_element_wise(strings, empty, separator))[0]
    )


def _unpack_strings(packed: bytes) -> KeyCounts:
    strings = pc.split_pattern(
        pa.array([zstandard.decompress(packed)], pa.large_binary()), _SEPARATOR
    ).flatten()[:-1]
    return KeyCounts(strings, np.ones(len(strings), np.int8))


def _build_frequency_blocks(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each block's vocabulary, sorted by hash, and its sparse document-by-pre-token frequency matrix."""
    tokenizer = SentencePieceProcessor(model_proto=model.value)
    for chunk in chunks(batches, BLOCK_BYTES):
        pre_tokens, counts_per_text = _pre_tokenize(chunk["text"], tokenizer)
        encoded = pre_tokens.dictionary_encode()
        order = np.argsort(_hash_pre_tokens(encoded.dictionary))
        columns = np.argsort(order)[encoded.indices.to_numpy()]
        flat_indices, frequencies = np.unique(
            np.repeat(np.arange(len(chunk)), counts_per_text) * len(order) + columns,
            return_counts=True,
        )
        documents = pa.StructArray.from_arrays(
            [chunk["doc_id"], chunk["n_bytes"]], ["doc_id", "n_bytes"]
        )
        yield pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays([0, len(chunk)], documents),
                "vocabulary": [_pack_strings(encoded.dictionary.take(order))],
                "distinct": [
                    pack_numbers(
                        np.bincount(
                            flat_indices // max(len(order), 1), minlength=len(chunk)
                        )
                    )
                ],
                "gaps": [
                    pack_numbers(np.diff(flat_indices, prepend=0) % max(len(order), 1))
                ],
                "frequencies": [pack_numbers(frequencies)],
            }
        )


def _count_pieces(pre_tokens: KeyCounts, model: Broadcast) -> np.ndarray:
    tokenizer = SentencePieceProcessor(model_proto=model.value)
    piece_counts = []
    for start in range(0, len(pre_tokens.values), _ENCODE_BATCH_SIZE):
        # Prepend a newline so that each pre-token is encoded as it would be mid-text, without the dummy prefix space.
        lines = [
            b"\n" + pre_token
            for pre_token in pre_tokens.values.slice(
                start, _ENCODE_BATCH_SIZE
            ).to_pylist()
        ]
        piece_counts += map(len, tokenizer.encode(lines, num_threads=1))
    return np.array(piece_counts) - len(tokenizer.encode("\n"))


def _sum_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        piece_counts = unpack_lookup_results(block)
        columns = np.cumsum(unpack_numbers(block["gaps"])) % max(len(piece_counts), 1)
        prefix_sums = np.append(
            0, np.cumsum(piece_counts[columns] * unpack_numbers(block["frequencies"]))
        )
        n_tokens = np.diff(
            prefix_sums[np.cumsum(unpack_numbers(block["distinct"]))], prepend=0
        )
        documents = pa.RecordBatch.from_pylist(
            block["documents"], pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64()})
        )
        yield documents.append_column("n_tokens", pa.array(n_tokens, pa.int64()))


def count_tokens(docs: DataFrame, model_path: str = DEFAULT_MODEL) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, exactly matching SentencePiece's encoding of each full text.

    ``model_path`` is a file on the submitting machine; relative paths are resolved against ``TOKENIZER_DIR``.
    BOS and EOS tokens are not counted. Models whose per-pre-token counts would not be additive are rejected.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Each row is counted
    separately, even if its id is null or duplicated. Other columns are ignored, and empty input produces
    empty output.
    """
    model = docs.sparkSession.sparkContext.broadcast(_load_model(model_path))
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.length(encode_utf8()).cast("bigint").alias("n_bytes"),
        encode_utf8().alias("text"),
    )
    blocks = texts.mapInArrow(
        partial(_build_frequency_blocks, model=model),
        "documents array<struct<doc_id: bigint, n_bytes: bigint>>, "
        "vocabulary binary, `distinct` binary, gaps binary, frequencies binary",
    )
    piece_count_lookup = LookupSpec(
        keys_of=_unpack_strings,
        hashes=_hash_pre_tokens,
        pack=lambda keys: _pack_strings(keys.values),
        unpack=_unpack_strings,
        answer=partial(_count_pieces, model=model),
    )
    joined_blocks = with_lookup_results(
        *materialize_blocks(blocks), "vocabulary", piece_count_lookup
    )
    return joined_blocks.drop("vocabulary").mapInArrow(
        _sum_pieces, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
