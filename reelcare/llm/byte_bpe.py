"""Vocabulary loading, pre-tokenization and encoding for byte-level BPE."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from reelcare.llm.batches import (
    TextSegments,
    to_object_array,
    split_chunks,
    raw_bytes,
    remembering,
)

# The symbol for a space in the byte-level alphabet.
_SPACE_SYMBOL = "Ġ"
_WHITE_SPACE = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]


def read_tokenizer_definition(path: str | Path) -> str:
    """Read a ``tokenizers`` JSON file and validate that it defines plain byte-level BPE."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


class PreTokenizer:
    """Splits texts into chunks, then words, so the slow second stage runs once per distinct chunk."""

    def __init__(self, definition: str) -> None:
        added_tokens = json.loads(definition)["added_tokens"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

        is_space = np.array([bytes([byte]) in _WHITE_SPACE for byte in range(256)])
        is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        ends_word = np.outer(
            ~is_space, [bytes([byte]).isspace() for byte in range(256)]
        )
        ends_word |= np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
        for special_token in self.special_ids:
            for pair in pairwise(special_token.encode()):
                ends_word[pair] = False
        self._ends_word = ends_word.ravel()
        self._ends_wide_space = np.zeros(1 << 16, bool)
        self._ends_wide_space[
            [int.from_bytes(s[-2:]) for s in _WHITE_SPACE if len(s) > 1]
        ] = True

    def chunks(self, texts: pa.StringArray) -> TextSegments:
        """Split at guaranteed word boundaries: after ASCII letters and where whitespace begins."""

        def find_boundaries(data: np.ndarray) -> np.ndarray:
            pairs = data[:-1].astype(np.intp) << 8 | data[1:]
            is_boundary = self._ends_word[pairs]
            is_boundary[1:] &= ~self._ends_wide_space[pairs[:-1]]
            return is_boundary

        return split_chunks(texts, find_boundaries)

    def words(self, chunk: str) -> list[str]:
        """Split a chunk into special tokens and words, mapping words to the byte-level alphabet."""
        parts = self._specials.split(chunk)
        if len(parts) == 1 and chunk.isascii() and chunk.removeprefix(" ").isalpha():
            return [chunk.replace(" ", _SPACE_SYMBOL)]
        words = []
        for part in parts:
            words += (
                [part]
                if part in self.special_ids
                else [word for word, _ in self._split(part)]
            )
        return words


def make_id_encoder(
    definition: str,
) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
    """Build an encoder that maps texts to flattened token ids and per-text offsets."""
    pre_tokenizer = PreTokenizer(definition)
    tokenize = Tokenizer.from_str(definition).model.tokenize

    @remembering
    def encode_chunk(chunk: str) -> bytes:
        ids = array("I")
        for word in pre_tokenizer.words(chunk):
            if word in pre_tokenizer.special_ids:
                ids.append(pre_tokenizer.special_ids[word])
            else:
                ids.fromlist([token.id for token in tokenize(word)])
        return ids.tobytes()

    def encode(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        chunks = pre_tokenizer.chunks(texts)
        encoded_chunks = pa.array(
            list(map(encode_chunk, to_object_array(chunks.distinct))), pa.binary()
        )
        data, offsets = raw_bytes(encoded_chunks.take(chunks.slots))
        return data.view(np.uint32), offsets[chunks.bounds] // 4

    return encode
