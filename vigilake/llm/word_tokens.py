"""Token ids of whole texts from a ``tokenizers`` vocabulary that splits at white space."""

from __future__ import annotations

import os
from array import array
from functools import cache
from unicodedata import normalize


class WordTokens(dict):
    """Ids by word.

    The tokenizer must treat what stands between spaces and line ends on its own, as
    vocabularies with word ends do. Each different word then goes through the library once,
    and a text's ids are those of its words in order. Special tokens in a text are ordinary
    text.
    """

    #: Marks that often end a word; after a letter or digit they are tokens of their own.
    apart = frozenset(".,")

    def __init__(self, tokenizer_json: bytes, most_words: int = 1 << 20):
        """``most_words`` bounds the words kept; the table starts anew when full."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json.decode()), most_words
        self.tokenizer.encode_special_tokens = True
        normalized = self.tokenizer.normalizer.normalize_str("Az") if self.tokenizer.normalizer else ""
        self.lower = normalized == "az" and [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("az")] == ["az"]

    def __missing__(self, word: str) -> bytes:
        # The library splits there too, unless normalising leaves a mark at the end of the letters.
        if word[-1:] in self.apart and normalize("NFC", word[:-1]).lower().isalnum():
            ids = self[word[:-1]] + self[word[-1]]
        elif self.lower and word.isascii() and word.isalpha():  # one piece, which only changes case
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(word.lower())]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """Ids of a text (none for null) as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@cache
def word_tokens(tokenizer_json: bytes) -> WordTokens:
    """The table of this process for a vocabulary."""
    return WordTokens(tokenizer_json)
