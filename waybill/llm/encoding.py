"""Exact token ids of whole texts, from fragments that are encoded once and remembered."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' own patterns read it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space, then a word; white space at the end of a text stands alone.
FRAGMENT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
REMEMBERED = 600_000
LONG = 24
END = b"\0"
#: How byte-level vocabularies split a text into words before merging bytes.
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write each byte: printable Latin-1 ones stand
    for themselves, the others follow from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranked(library: Tokenizer, end: str = "") -> tuple[dict[bytes, int], list[int]]:
    """A vocabulary's tokens as bytes with their merge order, and the id of each place in it.

    ``end`` is the suffix that marks a token as ending a word; it becomes ``END``."""
    model = json.loads(library.to_str())["model"]
    letters = byte_letters()

    def data(token: str) -> bytes:
        last = bool(end) and token.endswith(end)
        return bytes(letters[c] for c in token[:len(token) - len(end) * last]) + END * last

    special = {t.content for t in library.get_added_tokens_decoder().values()}
    merged = [a + b if isinstance(m, str) else m[0] + m[1]
              for m in model["merges"] for a, b in [m.split(" ") if isinstance(m, str) else m]]
    plain = sorted(model["vocab"].keys() - set(merged) - special, key=model["vocab"].get)
    order = list(dict.fromkeys(plain + merged))
    return ({data(t): i for i, t in enumerate(order)},
            [model["vocab"][t] for t in order])


class Remembered(dict):
    """The ids of fragments met so far; a new one is encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, fragment: str) -> bytes:
        self[fragment] = ids = self.encode(fragment)
        return ids

    def joined(self, fragments: list[str]) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, fragments))


class ForcedCutEncoder:
    """Byte-pair encoding in fragments between cuts that no token can cross.

    Two bytes that no vocabulary token holds side by side always end up in different tokens, and
    no merge on one side depends on the other. A text is cut at such places, fragments are encoded
    independently (each distinct one once per worker), and their ids are concatenated. Of all such
    places, those before white space and between two letters are used: there, the pattern that
    splits a text into words treats both sides as it treats the whole.
    """

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        ranks, self.ids = _ranked(self.library)
        self.merger = tiktoken.Encoding("fragments", pat_str=BYTE_LEVEL_WORDS,
                                        mergeable_ranks=ranks, special_tokens={})
        self.joined = np.zeros((256, 256), dtype=bool)
        for data in ranks:
            pair = np.frombuffer(data, np.uint8)
            self.joined[pair[:-1], pair[1:]] = True
        added = self.library.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        self.token_bytes = [b""] * (1 + max([*self.ids, *added]))
        for data, rank in ranks.items():
            self.token_bytes[self.ids[rank]] = data
        for i, token in added.items():
            self.token_bytes[i] = token.content.encode()
        white = list(b"\t\n\v\f\r ")
        words = np.setdiff1d(np.arange(128), white)
        self.cuts_before_white = not self.joined[np.ix_(words, white)].any()
        self.fragments = Remembered(self.encode_fragment)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers.

        A text that holds a special token's own string goes through the library whole, since
        such a string is found before any cut is made."""
        if self.whole(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids,
                            "<u4").tobytes()
        return self.fragments.joined(FRAGMENT.findall(text))

    def whole(self, text: str) -> bool:
        """Whether a text has to be encoded in one piece."""
        return not self.cuts_before_white or any(s in text for s in self.special)

    def encode_fragment(self, fragment: str) -> bytes:
        parts = self.forced_parts(fragment) if len(fragment) > LONG else [fragment]
        return b"".join(array("I", map(self.ids.__getitem__, self.merger.encode_ordinary(p))).tobytes()
                        for p in parts)

    def forced_parts(self, fragment: str) -> list[str]:
        """Cut between letters whose adjoining bytes no token holds side by side."""
        points = [c.encode() for c in fragment]
        first = np.array([p[0] for p in points])
        last = np.array([p[-1] for p in points])
        letter = np.array([unicodedata.category(c)[0] == "L" for c in fragment])
        cuts = np.flatnonzero(letter[:-1] & letter[1:] & ~self.joined[last[:-1], first[1:]]) + 1
        edges = [0, *cuts.tolist(), len(fragment)]
        return [fragment[a:b] for a, b in zip(edges, edges[1:])]

    def decode(self, ids: bytes) -> str:
        """The text of a sequence of ids, special tokens included."""
        data = b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data.decode("utf-8", "replace")


class LowerWordEncoder:
    """Ids under a vocabulary of lower-case words that drops white space.

    Words are encoded one by one, each distinct one once per worker. Texts with control
    characters or letters whose lower case depends on their neighbours, or that may hold a special
    token, go through the library whole."""

    UNUSUAL = re.compile("[\x00\x1c-\x1fΣİ]|<\\|")
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        ranks, self.ids = _ranked(self.library, "</w>")
        self.merger = tiktoken.Encoding("words", pat_str="[^\x00]+\x00",
                                        mergeable_ranks=ranks, special_tokens={})
        self.words = Remembered(self.encode_word)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.UNUSUAL.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids,
                            "<u4").tobytes()
        return self.words.joined(text.lower().split())

    def encode_word(self, word: str) -> bytes:
        marked = self.PIECES.sub("\\g<0>\0", unicodedata.normalize("NFC", word))
        return array("I", map(self.ids.__getitem__, self.merger.encode_ordinary(marked))).tobytes()


@lru_cache(maxsize=2)
def forced_cut_encoder(path: str) -> ForcedCutEncoder:
    """This worker's encoder for a vocabulary file, with what it remembers."""
    return ForcedCutEncoder(path)


@lru_cache(maxsize=2)
def lower_word_encoder(path: str) -> LowerWordEncoder:
    """This worker's encoder for a vocabulary file, with what it remembers."""
    return LowerWordEncoder(path)
