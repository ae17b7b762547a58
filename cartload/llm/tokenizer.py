"""Load a `tokenizers` vocabulary file for use in Spark tasks."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from cartload.llm.batches import unpack_lists
from cartload.llm.word_cache import SPECIAL_TOKEN_PREFIX, WordCache, split_words

ID_BYTES = 4

# Pipeline steps of the two common BPE configurations. Neither lets a token span a `WordCache` word boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WHITESPACE_PRESERVING_STEPS = [_BYTE_LEVEL | {"use_regex": True}]
_WHITESPACE_DROPPING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]


def resolve_vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {file_name}"
        )
    return os.path.join(folder, file_name)


class Tokenizer:
    """Encodes whole texts to the same ids as `tokenizers`, without added special tokens, truncation or padding.

    Only the driver needs the vocabulary file; its fixed-size content is broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.version = hashlib.sha256(
            f"{tokenizers.__version__}\n{definition}".encode()
        ).hexdigest()
        config = json.loads(definition)
        self._by_word = _supports_word_cache(config)
        self.ignores_spacing = (
            self._by_word and _get_pipeline_steps(config) == _WHITESPACE_DROPPING_STEPS
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the uint32 token ids of each text. Texts must be non-null."""
        return _get_cached_encoder(self._definition.value, self._by_word)(texts)

    def encode_stream(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets of the text boundaries."""
        ids, offsets = unpack_lists(self.encode(texts))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize the ids between each pair of consecutive offsets as one binary value of little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer((offsets * ID_BYTES).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@lru_cache(maxsize=1)
def _get_cached_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Return the encoder, cached per Python worker and reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if by_word:
        return WordCache(encode, pa.uint32())
    return lambda texts: pa.array(
        (encode([text])[0] for text in texts.to_pylist()), pa.list_(pa.uint32())
    )


def _supports_word_cache(config: dict[str, Any]) -> bool:
    added_tokens = config["added_tokens"]
    added_words, _ = split_words(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        _get_pipeline_steps(config)
        in (_WHITESPACE_PRESERVING_STEPS, _WHITESPACE_DROPPING_STEPS)
        and not config["model"].get("dropout")
        and len(added_words) == len(added_tokens)
        and all(
            token["content"].startswith(SPECIAL_TOKEN_PREFIX) for token in added_tokens
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )


def _get_pipeline_steps(config: dict[str, Any]) -> list[dict[str, Any]]:
    stages = [
        (config["normalizer"], "normalizers"),
        (config["pre_tokenizer"], "pretokenizers"),
    ]
    return [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
