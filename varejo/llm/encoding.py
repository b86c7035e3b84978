"""Token ids of whole texts, encoding each distinct word once per task."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np

SEPARATOR = "<|startoftext|>"
CACHED_WORDS = 1_200_000
POINTS = b".,"
LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and never joins text across ASCII white space.

    It must also part a full stop or comma from the letter before it. Such a tokenizer gives a text the ids of its words one after another, so a
    cache of words replaces most of the work. The cache is emptied when it holds
    CACHED_WORDS words, which bounds memory and changes no result.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.known: dict[bytes, bytes] = {}
        self.points = {b: self._ids(chr(b)).tobytes() for b in POINTS}

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """Ids of one text (null reads as empty) followed by end_id, as uint32."""
        raw = (text or "").encode("utf-8", "replace")
        words = (raw if b"<|" in raw else raw.lower()).split()
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = set(words)
        self._learn(new)
        ids = b"".join(map(self.known.__getitem__, words))
        return np.append(np.frombuffer(ids, np.uint32), np.uint32(end_id))

    def _learn(self, words: Iterable[bytes]) -> None:
        pointed, plain = [], set()
        for word in words:
            if b"<|" in word:  # may hold the separator itself
                self.known[word] = self._ids(word.decode()).tobytes()
            elif len(word) > 1 and word[-1] in POINTS and word[-2] in LETTERS:
                pointed.append(word)
                plain.add(word[:-1])
            else:
                plain.add(word)
        plain = list(plain.difference(self.known))
        self._encode(plain)
        self.known.update((w, self.known[w[:-1]] + self.points[w[-1]]) for w in pointed)

    def _encode(self, plain: list[bytes]) -> None:
        if not plain:
            return
        ids = self._ids(SEPARATOR.join(w.decode() for w in plain))
        cuts = np.flatnonzero(ids == self.separator)
        starts, ends = np.append(0, cuts + 1) * 4, np.append(cuts, len(ids)) * 4
        raw = ids.tobytes()
        self.known.update((w, raw[a:b]) for w, a, b in zip(plain, starts.tolist(), ends.tolist()))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file, kept from task to task.

    It is kept beside the tokenizers library, since this module may be sent to workers by value.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_word_encoders", {})
    if path not in kept:
        kept[path] = WordEncoder(path)
    return kept[path]
