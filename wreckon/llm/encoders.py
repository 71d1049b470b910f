"""A common token-counting interface for Hugging Face, SentencePiece and tiktoken tokenizers."""

from base64 import b64decode
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from wreckon.llm.texts import WHITESPACE

# The character that represents a space in SentencePiece.
SPACE_MARKER = "▁"


class Encoder:
    """Encodes texts and pre-tokens without adding special tokens, truncating or padding.

    A pre-token starts where a whitespace byte in `blanks` follows a word. `opening` is the prefix
    that the tokenizer implicitly prepends to every non-empty text.
    """

    blanks = WHITESPACE
    opening = b""

    def encode(self, text: str) -> list[int]:
        """Encode a complete text as token ids."""
        raise NotImplementedError

    def encode_part(self, pre_token: str) -> list[int]:
        """Encode a pre-token as it would be tokenized within a text."""
        return self.encode(pre_token)

    def lengths(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the token count of each pre-token."""
        return np.array(
            [len(self.encode_part(pre_token)) for pre_token in pre_tokens], np.int64
        )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, which can be broadcast."""

    suffix: str
    contents: bytes
    split_pattern: str | None

    @classmethod
    def read(cls, file: str, split_pattern: str | None = None) -> "Vocabulary":
        """Read a `.json`, `.model` or `.tiktoken` file. Only `.tiktoken` takes `split_pattern`."""
        path = Path(file)
        if path.suffix not in _ENCODERS:
            raise ValueError(
                f"a tokenizer file ends in one of {sorted(_ENCODERS)}: {file}"
            )
        if (path.suffix == ".tiktoken") != bool(split_pattern):
            raise ValueError(
                "give a split_pattern with a .tiktoken file, and with no other"
            )
        return cls(path.suffix, path.read_bytes(), split_pattern)


@lru_cache(maxsize=2)
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """Return the encoder for `vocabulary`, cached per process."""
    return _ENCODERS[vocabulary.suffix](vocabulary)


class _HuggingFaceEncoder(Encoder):
    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_buffer(vocabulary.contents)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def lengths(self, pre_tokens: list[str]) -> np.ndarray:
        tokens = self._tokenizer.encode(
            pre_tokens, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(
            np.array(tokens.word_ids, np.int64), minlength=len(pre_tokens)
        )


class _SentencePieceEncoder(Encoder):
    # Split on spaces only, since SentencePiece tokens can span tabs and newlines.
    blanks = b" "

    def __init__(self, vocabulary: Vocabulary):
        self._processor = SentencePieceProcessor(model_proto=vocabulary.contents)
        self.opening = (
            b" " if self._processor.normalize("a").startswith(SPACE_MARKER) else b""
        )

    def encode(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def encode_part(self, pre_token: str) -> list[int]:
        unprefixed = pre_token[len(self.opening) :]
        return (
            self.encode(unprefixed)
            if unprefixed
            else [self._processor.piece_to_id(SPACE_MARKER)]
        )


class _TiktokenEncoder(Encoder):
    def __init__(self, vocabulary: Vocabulary):
        entries = map(bytes.split, filter(None, vocabulary.contents.splitlines()))
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        self._encoding = Encoding(
            "ranks",
            pat_str=vocabulary.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)


_ENCODERS = {
    ".json": _HuggingFaceEncoder,
    ".model": _SentencePieceEncoder,
    ".tiktoken": _TiktokenEncoder,
}
