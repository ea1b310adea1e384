"""Token ids of whole texts, fast where words repeat."""

from __future__ import annotations

import functools
import re
import struct

from tokenizers import Tokenizer

_LATIN = [chr(c) for c in range(0xC0, 0x250) if chr(c).isalpha() and len(chr(c).lower()) == 1]
_PROBE = "Ab cd,\nef  12 g's don't ÀÉß3 x-y"


class _Encoded(dict):
    """Packed ids by word, in UTF-8; a word that is asked for first is encoded then.

    Once `most` words are known no others are kept; frequent words come early, so they are among them.
    """

    def __init__(self, tokenizer: Tokenizer, most: int, longest: int):
        super().__init__()
        self._tokenizer, self._most, self._longest = tokenizer, most, longest
        # A word of Latin letters can go straight to the model where the steps before it only exchange letters.
        self._latin, self._runs, self._model = {}, None, tokenizer.model
        parts = self.split("Az" + "".join(_LATIN))
        if len(parts) == 1 and self.split("Az") == ["az"]:
            self._latin = str.maketrans({c: "".join(self.split(c)) for c in _LATIN})
            self._letters = re.compile(f"[a-z{''.join(_LATIN)}]+")
        # Letters, digits and marks are encoded apart where the tokenizer parts them; an apostrophe may bind letters.
        if self._latin and self.split("ab,.cd.12") == ["ab", ",.", "cd", ".", "1", "2"]:
            self._runs = re.compile(self._letters.pattern + r"|[0-9]|[!-&(-/:-@\[-`{-~]+")

    def split(self, text: str) -> list[str]:
        steps = self._tokenizer
        text = steps.normalizer.normalize_str(text) if steps.normalizer else text
        return [part for part, _ in steps.pre_tokenizer.pre_tokenize_str(text)] if steps.pre_tokenizer else [text]

    def whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if self._latin and self._letters.fullmatch(text):
            ids = [token.id for token in self._model.tokenize(text.translate(self._latin))]
            packed = struct.pack(f"<{len(ids)}I", *ids)
        elif self._runs and len(runs := self._runs.findall(text)) > 1 and sum(map(len, runs)) == len(text):
            packed = b"".join([self[run.encode("utf-8")] for run in runs])
        else:
            packed = self.whole(text)
        if len(word) <= self._longest and len(self) < self._most:
            self[word] = packed
        return packed


class WordwiseTokenizer:
    """Encodes a text word by word and remembers words.

    Exact for tokenizers whose tokens never span ASCII white space, which
    the constructor checks on a sample.  Ids come as packed unsigned 32-bit little-endian bytes.
    """

    def __init__(self, tokenizer_file: str, most_remembered: int = 500_000, longest_remembered: int = 48):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self._known = _Encoded(tokenizer, most_remembered, longest_remembered)
        self._folds = self._known.split("AZ") == ["az"]
        self._specials = [t.content.lower().encode("utf-8") for t in tokenizer.get_added_tokens_decoder().values()]
        ids = tokenizer.encode(_PROBE, add_special_tokens=False).ids
        if self.encode_batch([_PROBE]) != [struct.pack(f"<{len(ids)}I", *ids)]:
            raise ValueError(f"{tokenizer_file} joins words across white space")

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; a null text has none."""
        ids_of, packed = self._known.__getitem__, []
        for text in texts:
            raw = (text or "").encode("utf-8")
            lower = raw.lower() if self._folds else raw
            if any(special in lower for special in self._specials):  # such a name means one token only as it is spelled
                packed.append(self._known.whole(text))
            else:
                packed.append(b"".join(map(ids_of, lower.split())))
        return packed


@functools.cache
def worker_tokenizer(tokenizer_file: str) -> WordwiseTokenizer:
    """One tokenizer for all tasks of a Python worker, so that later tasks find known words."""
    return WordwiseTokenizer(tokenizer_file)
