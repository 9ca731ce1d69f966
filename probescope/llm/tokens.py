"""Token ids of whole texts, as packed little-endian 32-bit numbers."""

from __future__ import annotations

import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 0
ID_BYTES = 4
#: White space as the vocabulary's rules know it.
_SPACE = r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")  # also holds characters that the vocabulary takes for marks
_PIECE = re.compile(rf"{_SPACE}*(?:(?!{_SPACE}).)+|{_SPACE}+\Z", re.DOTALL)
#: Words of letters, numbers or marks, each with the space before it, as the vocabulary's rules make them.
_WORD = re.compile(r"\n| ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-&(-/:-@[-`{-~]+)")
#: Keys of most pieces: a word of letters, often with one mark after it.
_PLAIN = re.compile(r"(\0?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!,.:;?]?)")
#: What these rules don't cover: markers, apostrophes, other characters, and white space that no word follows at once.
_ODD = re.compile(r"<\||[^\n -&(-~À-ÖØ-öø-ɏ]|[ \n](?:[ \n]|\Z)")
#: The vocabulary writes bytes as characters: visible ones of Latin-1 as they are, the others as those from 256 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = sorted({*range(256)} - _VISIBLE)
_BYTES = "".join(chr(byte if byte in _VISIBLE else 256 + _OTHERS.index(byte)) for byte in range(256))
#: Marks pieces that no space precedes.
_BARE = "\0"
_KEPT = 500_000
#: Texts are taken together up to so many characters.
_GROUP = 4_000_000
_loaded: dict[str, Encoder] = {}


class _Ids(dict):
    """Ids of the texts met lately; those of any other are found when it is asked for.

    What is found stays only if it is put in.  A full table forgets the half
    that was put in first; texts still in use are found once more.
    """

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, text: str) -> bytes:
        return self._find(text)

    def __setitem__(self, text: str, ids: bytes) -> None:
        if len(self) >= _KEPT:
            newer = list(islice(self.items(), len(self) - len(self) // 2, None))
            self.clear()
            self.update(newer)
        super().__setitem__(text, ids)


class Encoder:
    """Encodes texts with a byte-level vocabulary, each different piece once.

    Such a vocabulary never joins a word to the white space after it, so a text
    may be cut before any white space and its pieces encoded on their own.
    Pieces repeat, but most different ones only join known words and marks in
    another way.  So the ids of words and marks are kept, and pieces are joined
    from them anew, which takes far less memory.  Cutting at every space and line
    end is fastest, but long white space is encoded as a run and must stay whole.

    Most pieces follow a space, which is left out of their keys.  Texts are
    taken in groups, and a piece is looked up once for all its places in one.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._ids = _Ids(self._find)

    def _find(self, key: str) -> bytes:
        """Ids of a piece that isn't kept: those of its words, or of a single word by the vocabulary's model."""
        if key.isascii() and key.isalpha():
            return self._word(key, " " + key)
        plain = _PLAIN.fullmatch(key)
        if plain:
            bare, word, mark = plain.groups()
            return self._ids[bare + word] + self._ids[_BARE + mark] if mark else self._word(key, word if bare else " " + word)
        piece = key[1:] if key.startswith(_BARE) else key if key.startswith("\n") else " " + key
        if _ODD.search(piece):
            return self._keep(key, self._tokenizer.encode(piece, add_special_tokens=False).ids)
        words = _WORD.findall(piece)
        if len(words) > 1:
            return b"".join([self._ids[w[1:] if w[0] == " " else w if w == "\n" else _BARE + w] for w in words])
        return self._word(key, piece)

    def _word(self, key: str, word: str) -> bytes:
        """Ids of a single word, with the space before it if there is one."""
        written = charmap_decode(word.encode(), "strict", _BYTES)[0]
        return self._keep(key, [token.id for token in self._model.tokenize(written)])

    def _keep(self, key: str, ids: list[int]) -> bytes:
        self._ids[key] = packed = array("I", ids).tobytes()
        return packed

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text followed by the end id; a null text counts as empty."""
        end = END_ID.to_bytes(ID_BYTES, "little")
        found = [b"".join((ids, end)) for group in _groups(texts) for ids in self._encode_group(group)]
        pa.default_memory_pool().release_unused()  # workers wait for further tasks and would hold it meanwhile
        return found

    def _encode_group(self, texts: list[str]) -> Iterator[bytes | memoryview]:
        simple = [len(t) <= _GROUP and _BARE not in t and not _LONG_SPACE.search(t) for t in texts]
        cut = self._cut_at_spaces([text for text, is_simple in zip(texts, simple) if is_simple])
        for text, is_simple in zip(texts, simple):
            yield next(cut) if is_simple else b"".join([self._ids[_BARE + piece] for piece in _PIECE.findall(text)])

    def _cut_at_spaces(self, texts: list[str]) -> Iterator[memoryview]:
        """Ids of texts without long white space, each different piece looked up once."""
        pieces = pc.split_pattern(pa.array([_BARE + text.replace("\n", " \n") for text in texts], pa.string()), " ")
        keys = pieces.values.dictionary_encode()
        different = [self._ids[key] for key in keys.dictionary.to_numpy(zero_copy_only=False)]
        _, places, ids = pa.array(different, pa.binary()).take(keys.indices).buffers()
        stops = np.frombuffer(places, np.int32)[pieces.offsets.to_numpy()].tolist()
        ids = memoryview(ids or b"")
        for start, stop in zip(stops, stops[1:]):
            yield ids[start:stop]


def _groups(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of limited size."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= _GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


def encoder(path: str) -> Encoder:
    """The encoder of this Python worker for the vocabulary file at ``path``."""
    if path not in _loaded:
        _loaded[path] = Encoder(path)
    return _loaded[path]
