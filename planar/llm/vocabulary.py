"""Walking through texts word by word, as a vocabulary with word ends parts them.

The vocabulary is a ``tokenizers`` JSON file of this kind: NFC, lower case, white
space dropped, a pattern that parts words, bytes written as letters, and special
tokens that count wherever a text has them.  White space always parts tokens, so
each distinct stretch between white space is worked out once and remembered.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable
from typing import Any

import regex

from planar.llm.memo import Memo


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it prints, else the next one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in prints else chr(next(others)) for b in range(256)}


class WordVocabulary:
    """Gives a value to each word; subclasses say which, and how a stretch's values join."""

    def __init__(self, definition: str):
        self.spec = json.loads(definition)
        split = next(p for p in self.spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.parts = regex.compile(split["pattern"]["Regex"])
        special = [re.escape(t["content"]) for t in self.spec["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})" if special else "((?!))")
        self.letters = byte_letters()
        self.words = Memo(lambda word: self.word_value(word.encode("utf-8").decode("latin-1").translate(self.letters)))
        self.stretches = Memo(self.stretch_value)

    def word_value(self, word: str) -> Any:
        """The value of a word whose bytes are written as letters."""
        raise NotImplementedError

    def special_value(self, token: str) -> Any:
        raise NotImplementedError

    def join(self, values: Iterable[Any]) -> Any:
        raise NotImplementedError

    def values(self, text: str | None) -> Iterable[Any]:
        """Values of the text's stretches between white space, in order; none for null."""
        if not text:
            return []
        self.stretches.trim()
        self.words.trim()
        # Python also splits at the four separators from 1C on, which are symbols to the vocabulary.
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):
            return map(self.stretches.__getitem__, re.split(r"[ \t\r\n]+", text))
        return map(self.stretches.__getitem__, text.split())

    def stretch_value(self, stretch: str) -> Any:
        values = []
        for i, part in enumerate(self.special.split(stretch)):
            if i % 2:
                values.append(self.special_value(part))
                continue
            part = unicodedata.normalize("NFC", part)
            # Letter by letter where Python would lower a final sigma in its own way.
            part = part.lower() if "Σ" not in part else "".join(map(str.lower, part))
            values += map(self.words.__getitem__, self.parts.findall(part))
        return self.join(values)
