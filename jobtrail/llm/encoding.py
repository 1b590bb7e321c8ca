"""Fast whole-text encoding with a byte-level BPE vocabulary.

A byte-level tokenizer never joins text across the point where white space
follows other characters. Texts are therefore cut there, each distinct word is
encoded once by the ``tokenizers`` library, and its ids are reused. The ids
equal those of encoding the whole text at once.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Unicode white space as the tokenizer's own pattern knows it
_OTHER_SPACE = r"\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = rf" \n{_OTHER_SPACE}"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
# runs of white space, and any white space but a blank or a line feed
_IRREGULAR = re.compile(f"[{_SPACE}][{_SPACE}]|[{_OTHER_SPACE}]").search
SHARED_WORDS = 300_000  # about 60 MB
# byte-level vocabularies spell bytes that don't print as characters from U+0100 on
_HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
_SPELLING = {b: 256 + k for k, b in enumerate(_HIDDEN)}


class _Words(dict):
    """Ids of words that all stand after the same ``lead``: a blank or nothing."""

    def __init__(self, tokenizer: Tokenizer, lead: str, size: int):
        super().__init__()
        self.tokenizer, self.model, self.lead, self.size = tokenizer, tokenizer.model, lead, size

    def __missing__(self, word: str) -> bytes:
        # letters up to U+024F are one piece to the tokenizer, so the model can take them directly
        if word.isalpha() and max(word) < "\u0250":
            spelled = (self.lead + word).encode().decode("latin-1").translate(_SPELLING)
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        elif word[-1:] in (".", ",") and word[:-1].isalpha() and max(word) < "\u0250":
            ids = self[word[:-1]] + array("I", [self.model.token_to_id(word[-1])]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(self.lead + word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 40:
            if len(self) >= self.size:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_file: str, plain: bool = True) -> TextEncoder:
    """An encoder that later tasks of the same Python worker use again, with the words it knows.

    The worker holds these words while it does other work, too, so they are few.
    """
    return TextEncoder(tokenizer_file, SHARED_WORDS, plain)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Ids of at most ``cached_words`` distinct words are kept, so memory is
    bounded however many the corpus has. If ``plain``, strings of special tokens
    that occur in a text are encoded as ordinary text, else as these tokens.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = 600_000, plain: bool = True):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        self._first = _Words(self.tokenizer, "", cached_words // 6)
        self._later = _Words(self.tokenizer, " ", cached_words)
        self._line_feed = self._first["\n"]
        self.vocabulary = self.tokenizer.get_vocab_size()

    def decode(self, ids: array) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _IRREGULAR(text):
            return b"".join([
                self._later[p[1:]] if p[0] == " " and len(p) > 1 else self._first[p] for p in _PIECES(text)
            ])
        later, lines = self._later.__getitem__, []
        for line in text.split("\n"):
            words = line.split(" ")
            words[0] = self._first[words[0]] if words[0] else b""
            words[1:] = map(later, words[1:])
            lines.append(b"".join(words))
        return self._line_feed.join(lines)
