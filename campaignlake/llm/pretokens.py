"""Byte-level BPE in two steps: cut a text into pre-tokens, then look each one up.

Most pre-tokens are vocabulary entries by themselves. Which entries those are
is settled once, when a tokenizer is loaded, by encoding every entry alone
with the tokenizer library. Only the other pre-tokens go through merging.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from array import array

import tiktoken
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

#: Pre-tokens that needed merging and are remembered by a worker before it starts over.
REMEMBERED = 100_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _character_class(name: str, characters: str) -> str:
    """The ranges of the Unicode class ``name`` as the tokenizer library has them, for use in ``[...]``."""
    runs = Split(Regex(rf"[^{name}]+"), "removed").pre_tokenize_str(characters)
    return "".join(re.escape(run[0]) + "-" + re.escape(run[-1]) for run, _ in runs)


def pretoken_pattern(last: int) -> str:
    """Contractions, words, numbers, symbols and white space, for texts up to code point ``last``."""
    characters = "".join(chr(i) for i in range(last + 1) if not 0xD800 <= i <= 0xDFFF)
    letter, number, space = (_character_class(c, characters) for c in (r"\p{L}", r"\p{N}", r"\s"))
    return (
        rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


class Vocabulary:
    """What workers need of a byte-level BPE tokenizer; small enough to broadcast, whatever the corpus.

    ``path`` is a ``tokenizers`` JSON file without normaliser or prefix space
    whose merges stand in the order of their token ids. Anything else is refused.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kind = spec["pre_tokenizer"] or {}
        plain = kind.get("type") == "ByteLevel" and kind.get("use_regex", True) and not kind.get("add_prefix_space")
        special = spec["added_tokens"]
        if not plain or spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.special = {t["content"]: t["id"] for t in special}
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the merges in {path} do not follow the order of token ids")
        self.ranks = {bytes(alphabet[c] for c in s): i for s, i in vocab.items() if s not in self.special}
        self.pattern, self.wide_pattern = pretoken_pattern(0xFFFF), pretoken_pattern(0x10FFFF)
        self.whole = self._whole_tokens(Tokenizer.from_file(path))

    def _whole_tokens(self, tokenizer: Tokenizer) -> dict[str, int]:
        """Vocabulary strings that are one pre-token and that the library encodes alone as one token."""
        strings, cut = [], re.compile(self.wide_pattern).findall
        for raw in self.ranks:
            try:
                strings.append(raw.decode())
            except UnicodeDecodeError:
                continue
        encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
        return {s: e.ids[0] for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1 and cut(s) == [s]}


class _Remembering(dict):
    """Token ids by pre-token; those outside the vocabulary are made when first seen."""

    def __init__(self, known: dict, make):
        super().__init__(known)
        self.known, self.make = known, make

    def __missing__(self, piece: str):
        if len(self) > len(self.known) + REMEMBERED:
            self.clear()
            self.update(self.known)
        value = self[piece] = self.make(piece)
        return value


class Encoder:
    """Encodes whole texts as the library does; special strings in a text become their token."""

    def __init__(self, vocabulary: Vocabulary):
        self._cut = re.compile(vocabulary.pattern).findall
        self._cut_wide = re.compile(vocabulary.wide_pattern).findall
        self._astral = re.compile("[\U00010000-\U0010ffff]").search
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self._special_ids = vocabulary.special
        core = tiktoken.Encoding("merges", pat_str=r"\s+|\S+", mergeable_ranks=vocabulary.ranks, special_tokens={})
        self._merge = core._core_bpe.encode_single_piece
        self._ids = _Remembering({s: self._packed([i]) for s, i in vocabulary.whole.items()}, lambda p: self._packed(self._merge(p.encode())))

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        packed = array("I", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _pieces(self, text: str) -> list[str]:
        return (self._cut_wide if self._astral(text) else self._cut)(text)

    def _parts(self, text: str) -> list[str]:
        """Texts and special strings in turn."""
        return self._special.split(text) if self._special else [text]

    def count(self, text: str | None) -> int:
        """How many tokens ``text`` has; null has none."""
        parts = self._parts(text or "")
        return len(parts) // 2 + sum(sum(map(len, map(self._ids.__getitem__, self._pieces(p)))) for p in parts[::2]) // 4

    def ids(self, text: str | None) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit numbers; null has none."""
        parts = self._parts(text or "")
        return b"".join(
            self._packed([self._special_ids[p]]) if i % 2 else b"".join(map(self._ids.__getitem__, self._pieces(p)))
            for i, p in enumerate(parts)
        )


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, loaded once per process."""
    return Vocabulary(path)


_encoders: dict[str, Encoder] = {}


def encoder_of(broadcast) -> Encoder:
    """This worker's encoder for a broadcast ``Vocabulary``; built once."""
    path = broadcast.value.path
    if path not in _encoders:
        _encoders[path] = Encoder(broadcast.value)
    return _encoders[path]
