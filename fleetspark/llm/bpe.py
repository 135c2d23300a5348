"""Byte-pair encoding with a vocabulary file of the ``tokenizers`` library.

Text is split into words as the file's own rules say. A word is then cut at its *forced boundaries*: two
neighbouring bytes that occur side by side inside no vocabulary token can never end up in one token, so the
parts on either side are encoded independently and their ids concatenated. Each worker remembers the words it
has met, so the merge loop runs once per distinct word and not once per occurrence.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from operator import add

# Words of the two split rules for text made of the characters outside ODD, where Python's classes for
# letters, digits and white space agree with the library's; other texts are split by the library itself.
ODD = re.compile("[\x1c-\x1f\x85İƀ-‏ - ※-\U0010ffff]")
LETTER, NUMBER, OTHER = "[A-Za-zªµºÀ-ÖØ-öø-ſ]", "[0-9²³¹¼½¾]", "(?:[^\\s\\w]|_)"
SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"
SPACED_WORDS = re.compile(f" ?{LETTER}+| ?{NUMBER}+|{SUFFIXES}| ?{OTHER}+|\\s+(?!\\S)|\\s+")
BARE_WORDS = re.compile(f"{LETTER}+|{NUMBER}|{SUFFIXES}|{OTHER}+")

CACHED_WORDS = 500_000
CACHED_LENGTH = 64


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The file's text: a few megabytes at most, so jobs broadcast it and workers need no access to the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {b: chr(b) for b in plain}
    for b in range(256):
        table.setdefault(b, chr(256 + len(table) - len(plain)))
    return [table[b] for b in range(256)]


def pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordCache(dict):
    """word -> ``make(ids)``. Starts from ``fixed`` and returns to it when full, so memory stays bounded."""

    def __init__(self, codec: Codec, make, fixed: dict | None = None):
        super().__init__(fixed or {})
        self.codec, self.make, self.fixed = codec, make, fixed or {}

    def __missing__(self, word: str):
        value = self.make(self.codec.word_ids("".join([self.codec.byte_chars[b] for b in word.encode("utf-8")])))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS + len(self.fixed):
                self.clear()
                self.update(self.fixed)
            self[word] = value
        return value


class Codec:
    """Encodes and decodes texts exactly as the library does with the same file and no added special tokens."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        spec = json.loads(vocabulary)
        model = spec["model"]
        self.library = Tokenizer.from_str(vocabulary)
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.normalizer, self.splitter = self.library.normalizer, self.library.pre_tokenizer
        self.byte_level = spec["decoder"] is not None
        self.byte_chars = byte_characters()
        whole = [t.removesuffix(self.end) if self.end else t for t in self.vocab]
        self.inner_pairs = {t[i:i + 2] for t in whole for i in range(len(t) - 1)}
        # Only a word's last fragment ends in the end-of-word mark, so the others need merges without it.
        self.final = self.inner = self.library.model
        if self.end:
            merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
            self.inner = BPE(vocab=self.vocab, merges=merges)
        self.words = WordCache(self, pack_ids)
        byte_of = {c: b for b, c in enumerate(self.byte_chars)}
        self.bytes_of = {t: bytes([byte_of[c] for c in t]) for t in self.vocab} if self.byte_level else {}
        self.bytes_of |= {t: t.encode("utf-8") for t in self.special}
        self.names = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if self.normalizer is None:
            return SPACED_WORDS.findall(text)
        return BARE_WORDS.findall(text.lower())

    def values(self, text: str, cache: WordCache) -> list:
        """What ``cache`` makes of each word and special token of a whole text, in order."""
        out = []
        for k, part in enumerate(self.special_pattern.split(text) if "<|" in text else [text]):
            if k % 2:
                out.append(cache.make([self.special[part]]))
            elif ODD.search(part):
                if self.normalizer is not None:
                    part = self.normalizer.normalize_str(part)
                out += [cache.make(self.word_ids(w)) for w, _ in self.splitter.pre_tokenize_str(part)]
            else:
                out += map(cache.__getitem__, self.split(part))
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(self.values(text, self.words))

    def fragments(self, symbols: str) -> list[str]:
        """A word cut at its forced boundaries."""
        if self.inner_pairs.issuperset(map(add, symbols, symbols[1:])):
            return [symbols]
        cuts = [i for i in range(1, len(symbols)) if symbols[i - 1:i + 1] not in self.inner_pairs]
        return [symbols[a:b] for a, b in zip([0, *cuts], [*cuts, len(symbols)])]

    def word_ids(self, symbols: str) -> list[int]:
        """The ids of one word, given in byte characters: those of its fragments in turn."""
        if not symbols:
            return []
        *first, last = self.fragments(symbols)
        return [t.id for part in first for t in self.inner.tokenize(part)] + [t.id for t in self.final.tokenize(last)]

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        tokens = map(self.names.__getitem__, memoryview(ids).cast("I").tolist())
        if not self.byte_level:
            return " ".join(tokens)
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")


@functools.cache
def shared_codec(vocabulary: str) -> Codec:
    """One codec per vocabulary in each Python process, with the words it has met so far."""
    return Codec(vocabulary)
