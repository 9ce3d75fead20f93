"""Token ids of whole texts by the ``tokenizers`` library, as little-endian 32-bit integers.

For vocabularies that drop white space, a text's ids are those of its words one after another. The library then
encodes every word once per Python worker and texts are put together from remembered bytes, which is several
times faster than encoding them whole. Other vocabularies encode whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from fxlake.llm.token_counts import Remembered

ID_TYPE = np.dtype("<u4")
STOPS = ".,;:!?*#$%&|"


class TextEncoder:
    """Whole texts to ids, without special tokens added; special strings in a text keep their ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.words = Remembered(self.encode_word)
        text, *parts = (self.encode_whole(t) for t in ("one Two.,\n3", "one", "Two.,", "3"))
        self.drops_space = text == b"".join(parts) and not self.encode_whole(" \n ")
        self.lowers_letters = self.drops_space and parts[1] == self.encode_letters("two") + self.encode_whole(".,")

    def encode_whole(self, text: str) -> bytes:
        return self.as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_letters(self, letters: str) -> bytes:
        return self.as_bytes([token.id for token in self.model.tokenize(letters)])

    def encode_word(self, word: str) -> bytes:
        """ASCII letters before stops go straight to the merges, past the library's normaliser and splitter."""
        letters = word.rstrip(STOPS)
        if not (self.lowers_letters and letters.isascii() and letters.isalpha()):
            return self.encode_whole(word)
        stops = word[len(letters):]
        return self.encode_letters(letters.lower()) + (self.words[stops] if stops else b"")

    @staticmethod
    def as_bytes(ids: list[int]) -> bytes:
        return np.array(ids, ID_TYPE).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; null and empty texts have none."""
        if not text:
            return b""
        if not self.drops_space:
            return self.encode_whole(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker; Spark's tasks are the parallelism, so the library's threads stay off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
