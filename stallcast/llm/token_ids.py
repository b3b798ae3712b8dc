"""Token ids of whole texts, one encoding per distinct word.

A tokenizer with a vocabulary of word pieces splits a text at blanks before
it looks up anything, so most of its work is repeated for words it has seen.
``TextEncoder`` cuts a text at the single blanks between two words, where the
tokenizer always cuts too, and remembers the ids of each part.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer, pre_tokenizers

# Parts remembered by a worker (about 150 bytes each) before it starts anew.
MAX_PARTS = 1_000_000

# A word of Latin letters that every Unicode version and normal form treats
# alike, with punctuation marks other than the apostrophe behind it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)").fullmatch
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)").split


class _ByteLetters(dict):
    """Code point to the printable letters that stand for its UTF-8 bytes."""
    _bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        value = self[code] = self._bytes.pre_tokenize_str(chr(code))[0][0]
        return value


class _Parts(dict):
    """Ids of the parts met so far, keyed by the part without its blank.

    A part that touches other white space has no ids of its own (None)."""

    def __init__(self, tokenizer: Tokenizer, blank: str, lower: bool, max_parts: int):
        super().__init__()
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, _ByteLetters()
        self.blank, self.lower, self.max_parts = blank, lower, max_parts
        # Parts at the start of a line have no blank before them.
        self.at_start = _Parts(tokenizer, "", lower, max_parts) if blank else self
        self.newline = array("I", tokenizer.encode("\n", add_special_tokens=False).ids).tobytes()

    def __missing__(self, part: str) -> bytes | None:
        if len(self) >= self.max_parts:
            self.clear()
        value = self[part] = self._encode(part)
        return value

    def _encode(self, part: str) -> bytes | None:
        if not part or part[0].isspace() or part[-1].isspace():
            return None if self.blank else self._whole(part)
        word, marks = plain.groups() if (plain := PLAIN(part)) else ("", "")
        if word and marks:
            return self[word] + self.at_start[marks]
        if word and self.lower and word != word.lower():
            return self[word.lower()]
        if word or marks:
            pieces = self.model.tokenize((self.blank + part).translate(self.letters))
            return array("I", [p.id for p in pieces]).tobytes()
        line, newline, rest = part.partition("\n")
        if newline and not line[-1].isspace() and not rest[0].isspace():
            return self[line] + self.newline + self.at_start[rest]
        return self._whole(self.blank + part)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Encodes texts with a tokenizers file (byte-level word pieces).

    Strings that look like special tokens are ordinary text."""

    def __init__(self, path: str, max_parts: int = MAX_PARTS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Some vocabularies have pieces that begin with a blank; others drop
        # blanks and capitals.
        self.keeps_blanks = self._whole("a  a") != self._whole("a a")
        lower = self._whole("A") == self._whole("a")
        self.parts = _Parts(self.tokenizer, " " if self.keeps_blanks else "", lower, max_parts)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        parts = text.split(" ")
        if not self.keeps_blanks:
            return b"".join(map(self.parts.__getitem__, parts))
        try:
            after = b"".join(map(self.parts.__getitem__, parts[1:]))
            if parts[0] and not parts[0][-1].isspace():
                return self.parts.at_start[parts[0]] + after
        except TypeError:  # a part without ids of its own
            pass
        first, *rest = BETWEEN_WORDS(text)
        return self._whole(first) + b"".join(
            [self._whole(p) if p[-1].isspace() else self.parts[p[1:]] for p in rest])


@functools.lru_cache(maxsize=2)
def encoder(path: str, max_parts: int = MAX_PARTS) -> TextEncoder:
    """The worker's encoder for a file; its memory lasts over tasks."""
    return TextEncoder(path, max_parts)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR),
    which every worker can read."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
