"""Encoding with a byte-level BPE vocabulary inside Python workers.

The vocabulary is a ``tokenizers`` file; tiktoken encodes with it, which gives the same ids
several times faster. Its pattern gives up on white space of a million characters in a row, so texts with
very long gaps are left to the tokenizers library.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

CACHED_PIECES = 300_000

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space characters in a row from which a text counts as having a long gap.
LONG_GAP = 100_000

_encodings: dict[str, tiktoken.Encoding] = {}
_vocabularies: dict[str, str] = {}
_tokenizers: dict[str, Tokenizer] = {}


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of() -> dict[str, int]:
    """Vocabulary files write visible Latin-1 bytes as they are, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> str:
    """The content of a ``tokenizers`` file, checked to be plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    parts = json.loads(content)
    splitter, model = parts.get("pre_tokenizer") or {}, parts["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", [])]
    plain = (
        parts.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and merged == sorted(merged)
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])
    )
    if not plain:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    return content


def encoding_of(vocabulary: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary's content, built once per process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encodings:
        _vocabularies[key] = vocabulary
        parts, byte_of = json.loads(vocabulary), _byte_of()
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special
        }
        _encodings[key] = tiktoken.Encoding(key, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[key]


def has_long_gap(text: str) -> bool:
    """Whether ``text`` has ``LONG_GAP`` white space characters in a row."""
    return len(text) >= LONG_GAP and any(len(gap[0]) >= LONG_GAP for gap in re.finditer(r"\s{1000,}", text))


def slow_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """A text's ids by the tokenizers library."""
    name = encoding.name
    if name not in _tokenizers:
        _tokenizers[name] = Tokenizer.from_str(_vocabularies[name])
        _tokenizers[name].no_truncation()
        _tokenizers[name].no_padding()
    return _tokenizers[name].encode(text, add_special_tokens=False).ids


def encode_ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    """A text's ids, little-endian and 32 bits each; special strings give their own id."""
    if has_long_gap(text):
        return np.array(slow_ids(encoding, text), "<u4").tobytes()
    return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


class TokenLengths(dict):
    """Token counts of pieces: a fixed table of frequent ones, the others encoded when first met.

    A byte-level vocabulary never joins a visible character with a space after it, so a text
    may be cut at every space that a visible character follows and its pieces counted alone. A
    str key is a piece with a space before it, a tuple holds the start of a text. Pieces
    that start with white space have no count of their own: the run they are in is encoded
    as a whole.
    """

    def __init__(self, encoding: tiktoken.Encoding, frequent: dict[str, int]):
        super().__init__(frequent)
        self.encoding, self.frequent = encoding, frequent

    def __missing__(self, piece: str | tuple[str]) -> int | None:
        if isinstance(piece, tuple):
            return self.exactly(piece[0])
        found = None if not piece or piece[0].isspace() else self.exactly(" " + piece)
        self[piece] = found
        return found

    def exactly(self, text: str) -> int:
        if has_long_gap(text):
            return len(slow_ids(self.encoding, text))
        if any(special in text for special in self.encoding.special_tokens_set):
            return len(self.encoding.encode(text, allowed_special="all"))
        return len(self.encoding.encode_ordinary(text))

    def count(self, text: str) -> int:
        """The tokens of a whole text."""
        if len(self) > CACHED_PIECES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        pieces: list = text.split(" ")
        pieces[0] = (pieces[0],)
        counts = list(map(self.__getitem__, pieces))
        return self.exactly(text) if None in counts else sum(counts)


_lengths: dict[str, TokenLengths] = {}


def token_lengths(vocabulary: str, frequent: dict[str, int]) -> TokenLengths:
    """This worker's counts, kept from task to task."""
    encoding = encoding_of(vocabulary)
    if encoding.name not in _lengths:
        _lengths[encoding.name] = TokenLengths(encoding, frequent)
    return _lengths[encoding.name]
