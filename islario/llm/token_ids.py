"""Encode text as token ids using a ``tokenizers`` definition, without adding special tokens.

Plain byte-level BPE tokenizers run on ``tiktoken``, which produces the same ids in a fifth of the time. The definition
is checked first to ensure that the ids will match. All other tokenizers fall back to ``tokenizers``.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

Encoder = Callable[[str], np.ndarray]

# Splits text into words like the byte-level pre-tokenizer. The atomic group is only a performance optimization.
_PRETOKENIZER_PATTERN = (
    r"(?>'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Unicode whitespace. Very long runs would overflow the stack of tiktoken's regex engine, so they are split out first.
_WHITESPACE_CLASS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITESPACE_MIN_LENGTH = 1 << 16
_LONG_WHITESPACE_PATTERN = re.compile(
    f"((?<![{_WHITESPACE_CLASS}])[{_WHITESPACE_CLASS}]{{{_LONG_WHITESPACE_MIN_LENGTH},}}(?![^{_WHITESPACE_CLASS}]))"
)


@dataclass(frozen=True)
class _HuggingFaceEncoder:
    definition: str

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


@dataclass(frozen=True)
class _RankEncoder:
    ranks: dict[bytes, int]
    added: dict[str, int]

    def _encoding(self, pattern: str):
        from tiktoken import Encoding

        return Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=self.ranks,
            special_tokens=self.added,
        )

    @cached_property
    def _of_text(self):
        return self._encoding(_PRETOKENIZER_PATTERN)

    @cached_property
    def _of_one_word(self):
        return self._encoding(r"(?s).+")

    def __call__(self, text: str) -> np.ndarray:
        segments = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_MIN_LENGTH
            else [text]
        )
        ids = [
            (self._of_one_word if i % 2 else self._of_text).encode_to_numpy(
                segment, allowed_special="all"
            )
            for i, segment in enumerate(segments)
        ]
        return np.concatenate(ids)


def _build_char_to_byte_map() -> dict[int, int]:
    """Map byte-level vocabulary code points from 256 up to their bytes. Printable bytes represent themselves."""
    printable = [
        *range(ord("!"), ord("~") + 1),
        *range(ord("¡"), ord("¬") + 1),
        *range(ord("®"), ord("ÿ") + 1),
    ]
    return dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))


def _is_plain_byte_bpe(definition: str) -> bool:
    """Check whether merging by token rank is guaranteed to match merging by the listed pairs.

    This holds if ids follow the merge order and the bytes of every token merge back into that single token.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += config["added_tokens"][1:]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        return False
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    tokenize = _HuggingFaceEncoder(definition).tokenizer.model.tokenize
    vocab_size_matches = len(
        model["vocab"].keys() - {token["content"] for token in config["added_tokens"]}
    ) == 256 + len(ids)
    return (
        vocab_size_matches
        and ids == sorted(set(ids))
        and all(len(tokenize(token)) == 1 for token in merged_tokens)
    )


def load_encoder(definition: str) -> Encoder:
    """Build a serializable encoder from the contents of a tokenizer JSON file. Each task initializes it once."""
    if not _is_plain_byte_bpe(definition):
        return _HuggingFaceEncoder(definition)
    config = json.loads(definition)
    char_to_byte = _build_char_to_byte_map()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    base_vocab = (
        (token, rank)
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    )
    return _RankEncoder(
        {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in base_vocab
        },
        added_tokens,
    )
