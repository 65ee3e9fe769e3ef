"""Batch tokenization that produces the same token ids as the `tokenizers` library for a given tokenizer file."""

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from cratewise.llm.blocks import Texts, binary_array, counts_to_offsets, concat_ranges

# Maps a batch of texts to their concatenated token ids and the token count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# The pre-tokenization pattern of byte-level BPE.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Contains a boundary that `_find_word_starts` splits on, so it can never occur inside a word.
_WORD_SEPARATOR = "| |"


def load_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from the contents of a tokenizer file. It adds no special tokens and never truncates.

    Plain byte-level BPE uses a fast path that produces the same ids over ten times as fast: each
    distinct word in a batch is encoded only once, with tiktoken.
    """
    config = json.loads(tokenizer_json)
    return (
        _WordLevelBpeEncoder(config)
        if _is_plain_byte_level(config)
        else _GeneralEncoder(tokenizer_json)
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merged_ids == list(range(256, 256 + len(merged_ids)))
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


class _GeneralEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the code points from U+0100 onward to the bytes they represent in a byte-level vocabulary.

    Visible Latin-1 bytes represent themselves and need no entry.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(remapped_bytes, start=256))


def _find_word_starts(texts: Texts) -> np.ndarray:
    """Return offsets that no token spans: text starts, and spaces or line feeds after a visible 1- or 2-byte character."""
    data = texts.data
    is_visible_char_end = (data > 0x20) & (data < 0x80)
    is_visible_char_end[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_visible_char_end[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_word_start[texts.offsets] = True
    return np.flatnonzero(is_word_start)


class _WordLevelBpeEncoder:
    def __init__(self, config: dict):
        vocabulary = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        num_mergeable = 256 + len(config["model"]["merges"])
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
            if token_id < num_mergeable
        }
        self._parts = config
        self._between = max(chain(vocabulary.values(), added_tokens.values())) + 1
        self._encoding = tiktoken.Encoding(
            "wordwise",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens | {_WORD_SEPARATOR: self._between},
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batch = Texts.of(texts)
        word_starts = _find_word_starts(batch)
        words = binary_array(batch.data, word_starts).dictionary_encode()
        joined_words = _WORD_SEPARATOR.encode().join(
            [*words.dictionary.to_numpy(zero_copy_only=False), b""]
        )
        try:
            ids = self._encoding.encode_to_numpy(
                joined_words.decode(), allowed_special="all"
            )
        except ValueError:
            # Fall back because tiktoken's regex engine fails on a million consecutive whitespace characters.
            return _GeneralEncoder(json.dumps(self._parts))(texts)
        word_ends = np.flatnonzero(ids == self._between)
        word_indices = words.indices.to_numpy()
        tokens_per_word = (np.diff(word_ends, prepend=-1) - 1)[word_indices]
        tokens_per_text = np.diff(
            counts_to_offsets(tokens_per_word)[
                np.searchsorted(word_starts, batch.offsets)
            ]
        )
        return (
            ids[
                concat_ranges(
                    word_ends[word_indices] - tokens_per_word, tokens_per_word
                )
            ],
            tokens_per_text,
        )
