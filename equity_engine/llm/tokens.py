"""Token ids of whole texts, one vocabulary lookup per distinct piece of text.

A tokenizer of the `tokenizers` library cuts text at white space before it
merges, so the ids of a text are the ids of its space-delimited pieces put
together. Pieces repeat far more often than they are new: each worker keeps the
ids of those it has seen, finds them again by hash for a whole batch at once, and
encodes only new ones.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from equity_engine.llm import words

#: Pieces a worker remembers; when there are more, it starts anew.
MOST_PIECES = 500_000
#: Slots of the table by hash, and the longest piece, in bytes, that is found by it.
_SLOTS = 1 << 21
_HASHED_BYTES = 64

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_OTHER_ASCII = ~_LETTER & (np.arange(256) < 128)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in `folder` (default: TOKENIZER_DIR), read where the job is planned."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def split_pattern(spec: dict) -> str:
    """The regular expression by which a tokenizer with an end mark finds words."""
    return next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if "pattern" in p)


class Encoder:
    """Ids of the texts of a column.

    With a vocabulary whose words carry an end mark, white space only separates
    and case is folded: pieces are the words. Otherwise a piece is a word with the
    white space before it, and byte-level vocabularies, which never join a letter to a
    mark or digit after it, cut it there too. `encode_new` returns the ids of pieces not seen before.
    """

    def __init__(self, spec: dict, encode_new: Callable[[list[str]], list[list[int]]]):
        self.words_only = bool(spec["model"].get("end_of_word_suffix"))
        cutter = spec.get("pre_tokenizer") or {}
        self.letters_end_pieces = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
        self.encode_new = encode_new
        self.marks = [t["content"].lower().encode() for t in spec.get("added_tokens", [])]
        ids = [*spec["model"]["vocab"].values(), *(t["id"] for t in spec.get("added_tokens", []))]
        self.vocabulary = max(ids, default=-1) + 1
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.slot_hash, self.slot_piece = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        self.ids, self.used = np.zeros(1 << 16, self.dtype), 0
        self.start, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and where each text's ids begin."""
        data, at = words.text_buffer(column)
        ids, counts = [np.zeros(0, self.dtype)], [np.zeros(0, np.int64)]
        for a, b in words.groups(np.diff(at)):
            found, sizes = self._group(data[at[a] : at[b]], at[a : b + 1] - at[a])
            ids.append(found)
            counts.append(sizes)
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)

    def _group(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        folded = _FOLDED[data]
        low = folded.tobytes()
        # A special token is recognised before case is folded or words are cut.
        marked = any(mark in low for mark in self.marks)
        if self.words_only and not marked:
            data = folded
        white = words.white_space(data)
        start, end = words.word_spans(white, at)
        if not self.words_only:
            # White space goes with the word after it, and at the end of a text stands alone.
            edge = np.zeros(len(data) + 1, bool)
            edge[end] = edge[at] = True
            edge[len(data)] = len(data) > 0
            if self.letters_end_pieces and not marked:
                edge[1:-1] |= _LETTER[data[:-1]] & _OTHER_ASCII[data[1:]] & ~white[1:]
            edges = np.flatnonzero(edge)
            start, end = edges[:-1], edges[1:]
        piece = self._pieces(data, start, end)
        first, count = self.start[piece], self.count[piece].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], count)]
        return ids, np.diff(total[np.searchsorted(start, at)])

    def _pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number under which each piece is kept."""
        if len(self.known) > MOST_PIECES:
            self._forget()
        h = words.span_hashes(data, start, end)
        h[end - start > _HASHED_BYTES] = 0
        slot = (h & np.uint64(_SLOTS - 1)).astype(np.int64)
        piece = self.slot_piece[slot]
        miss = np.flatnonzero((self.slot_hash[slot] != h) | (h == 0))
        if len(miss):
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(start[miss].tolist(), end[miss].tolist())]
            self._learn(dict.fromkeys(text for text in texts if text not in self.known))
            piece[miss] = np.fromiter(map(self.known.__getitem__, texts), np.int32, len(texts))
            self.slot_hash[slot[miss]], self.slot_piece[slot[miss]] = h[miss], piece[miss]
        return piece

    def _learn(self, new: dict[bytes, None]) -> None:
        if not new:
            return
        found = self.encode_new([text.decode() for text in new])
        sizes = np.array([len(x) for x in found])
        first, total = len(self.known), int(sizes.sum())
        self.ids = _roomy(self.ids, self.used + total)
        self.start, self.count = _roomy(self.start, first + len(new)), _roomy(self.count, first + len(new))
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(found), np.int64, total)
        self.start[first : first + len(new)] = self.used + np.cumsum(sizes) - sizes
        self.count[first : first + len(new)] = sizes
        self.known.update(zip(new, range(first, first + len(new))))
        self.used += total


def _roomy(x: np.ndarray, n: int) -> np.ndarray:
    return x if len(x) >= n else np.concatenate([x, np.zeros(max(n, 2 * len(x)) - len(x), x.dtype)])


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in shown}
    letters |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)}
    return [letters[b] for b in range(256)]


def _fold(text: str) -> str:
    """Composed letters in lower case, each letter by itself."""
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def encode_by_words(spec: dict, ids_of: Callable[[set[str]], dict[str, list[int]]]) -> Callable:
    """Ids of pieces from those of the words in them, for vocabularies with an end mark.

    `ids_of` gets words that aren't known yet, spelled in the vocabulary's letters.
    """
    find, letters = regex.compile(split_pattern(spec)).findall, byte_letters()
    added = {t["content"]: [t["id"]] for t in spec.get("added_tokens", [])}
    special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
    known: dict[str, list[int]] = {}

    def spell(word: str) -> str:
        return word if word.isascii() and word.isprintable() else "".join([letters[b] for b in word.encode()])

    def words_of(text: str) -> list:
        if special is None or "<" not in text:
            return list(map(spell, find(_fold(text))))
        return [w for part in special.split(text) for w in ([(part,)] if part in added else map(spell, find(_fold(part))))]

    def encode_new(texts: list[str]) -> list[list[int]]:
        split = list(map(words_of, texts))
        if len(known) > MOST_PIECES // 4:
            known.clear()
        known.update({(mark,): ids for mark, ids in added.items()})
        known.update(ids_of({word for own in split for word in own if word not in known}))
        return [known[own[0]] if len(own) == 1 else [i for word in own for i in known[word]] for own in split]

    return encode_new


def library_encoder(source: str) -> Encoder:
    """An encoder that asks the `tokenizers` library for the ids of new pieces."""
    import tokenizers

    spec = json.loads(source)
    library = tokenizers.Tokenizer.from_str(source)
    library.no_truncation()
    library.no_padding()
    merge = library.model.tokenize
    if spec["model"].get("end_of_word_suffix"):
        return Encoder(spec, encode_by_words(spec, lambda new: {w: [t.id for t in merge(w)] for w in new}))
    letters = byte_letters()

    def encode_new(texts: list[str]) -> list[list[int]]:
        alone = [text.removeprefix(" ").isalpha() for text in texts]
        rest = [text for text, one_word in zip(texts, alone) if not one_word]
        whole = iter(library.encode_batch_fast(rest, add_special_tokens=False))
        return [
            [t.id for t in merge(text.replace(" ", letters[32]) if text.isascii() else "".join([letters[b] for b in text.encode()]))]
            if one_word
            else next(whole).ids
            for text, one_word in zip(texts, alone)
        ]

    return Encoder(spec, encode_new)


_ENCODERS: dict[tuple[str, int], Encoder] = {}


def worker_encoder(source: str, build: Callable[[str], Encoder] = library_encoder) -> Encoder:
    """This worker's encoder for a tokenizer file's text, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = (build.__name__, hash(source))
    if key not in _ENCODERS:
        _ENCODERS[key] = build(source)
    return _ENCODERS[key]
