"""Byte-pair encoding of whole texts with the tokenizers library, each distinct word once.

Natural text repeats its words.  In byte-level vocabularies no token crosses the start of a
word (an optional space, then characters other than white space), so the ids of a text are
the ids of its words, one after another.  Every worker keeps the ids of words it has met, and
only new words pass through the library.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words remembered per worker before those not met since the last such moment are forgotten.
REMEMBERED_WORDS = 300_000

_WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s")
#: A word that is surely one unit of the tokenizer's pattern: a space, Latin letters.
_LATIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: A run of these after letters is one unit too; an apostrophe may begin an ending instead.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Python counts these separators as white space, the tokenizer's pattern does not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer's JSON file, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if it is visible in Latin-1,
    otherwise the next of those from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


class Remembered(dict):
    """What was found out about words, each when it is first looked up; at most twice ``most`` words are kept."""

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most, self.older = most, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.pop(word, None)
        self[word] = found = self.find(word) if found is None else found
        return found

    def find(self, word: str) -> bytes:
        raise NotImplementedError

    def forget(self) -> None:
        """Called between batches: when there are too many words, those not met for long go."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()


class _Words(Remembered):
    """The ids of words, as bytes."""

    def __init__(self, tokenizer: Tokenizer, most: int) -> None:
        super().__init__(most)
        self.encode, self.tokenize, self.letters = tokenizer.encode, tokenizer.model.tokenize, _byte_letters()

    def find(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if not _LATIN.fullmatch(letters):
            return np.array(self.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if letters.isascii():
            spelled = self.letters[32] + letters[1:] if letters[0] == " " else letters
        else:
            spelled = letters.encode().decode("latin-1").translate(self.letters)
        ids = array("I", [t.id for t in self.tokenize(spelled)]).tobytes()
        return ids if len(letters) == len(word) else ids + self[word[len(letters) :]]


class Encoder:
    """Turns texts into little-endian unsigned 32-bit ids; special tokens in texts are plain text."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = self.tokenizer.pre_tokenizer
        self.by_word = self.tokenizer.normalizer is None and isinstance(split, pre_tokenizers.ByteLevel) and not split.add_prefix_space
        self.by_word &= all(t.special for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known = _Words(self.tokenizer, remembered)

    def whole(self, text: str) -> bytes:
        """The ids of a text that passes through the library in one piece."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        self.known.forget()
        ids = self.known.__getitem__
        return [b"".join(map(ids, _WORDS.findall(t))) if self.by_word and not any(c in t for c in _SEPARATORS) else self.whole(t) for t in texts]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a definition; its word memory serves all tasks of the worker."""
    return Encoder(definition)
