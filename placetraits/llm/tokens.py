"""Token ids of whole texts, word by word.

Vocabularies whose pre-tokenizer drops white space encode each word on its
own, and most words of a corpus repeat.  A worker therefore encodes a word
once and joins the stored ids, which is several times faster than encoding
every text from scratch and gives the same ids.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4
#: Words kept per worker; the frequent ones come early, later ones are encoded each time.
MAX_WORDS = 1_000_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"([{_LETTERS}]*)([.,;:!?]*)")
#: Characters that Python splits at and the pre-tokenizer keeps.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


class _Words(dict):
    """Little-endian ids by word, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        accents = [chr(c) for c in range(0xC0, 0x100)]
        self.spelled = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in accents if c.isalpha()}

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            letters, marks = plain.groups()
            found = self.model.tokenize(letters.lower().translate(self.spelled)) if letters else []
            ids = [t.id for t in found] + [t.id for t in (self.model.tokenize(marks) if marks else [])]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < MAX_WORDS and len(word) <= 100:
            self[word] = packed
        return packed


class WordTokenizer:
    """Encodes texts with a vocabulary file whose pre-tokenizer drops white space.

    A control string of the vocabulary that stands in a text is encoded as the
    characters it is made of, or, with ``control``, as its own id.
    """

    def __init__(self, path: str, control: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not control
        self.control = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if control else []
        self.words = _Words(self.tokenizer)

    def packed(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; no text gives none."""
        if not text:
            return b""
        if _NOT_SPACE.search(text) or any(c in text for c in self.control):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.words.__getitem__, text.split()))

    def sentence_ends(self) -> np.ndarray:
        """By id: whether the token closes a sentence."""
        ends = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            ends[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
        return ends


@lru_cache(maxsize=2)
def word_tokenizer(path: str, control: bool = False) -> WordTokenizer:
    """One tokenizer per vocabulary file and worker, so that tasks share its words."""
    return WordTokenizer(path, control)
