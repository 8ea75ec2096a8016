"""Byte-pair encoding and decoding by a depth-first walk over the trie of distinct words.

The last token of a prefix's encoding decides everything about how the encoding
goes on: taking that token away leaves the encoding of the shorter prefix. So the
walk keeps one state per prefix, its last token. A longer prefix ends in the one
vocabulary token that may stand after the state it leaves behind. Words that
share a prefix share its states, and those are computed once.
"""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from equity_engine.llm.frames import map_batches
from equity_engine.llm.tokens import Encoder, encode_by_words, worker_encoder


class TrieEncoder:
    """Encodes sets of words with a merge list whose words end in an end mark."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: For each pair of token ids, when it merges; for each token, its rank and its two parts.
        self.rank, self.parts = {}, {}
        for rank, (a, b) in enumerate(merges):
            pair = (self.vocab[a], self.vocab[b])
            self.rank[pair] = rank
            self.parts.setdefault(self.vocab[a + b], (rank, *pair))
        self.width = {i: len(t) for t, i in self.vocab.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        self.tokens = {t: i for t, i in self.vocab.items() if self._reachable(i)}
        sizes = Counter(len(t.removesuffix(self.end)) for t in self.tokens)
        #: How many letters the last token can have, the most usual first; just one token fits, so the order is free.
        self.lengths = sorted(sizes, key=lambda n: (abs(n - 2.5), n))

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's own letters ends in this token."""
        if token not in self.parts:
            return True
        rank, left, right = self.parts[token]
        return self._apart(left, right, rank)

    def _apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether two neighbouring tokens stay apart at every merge before `until`.

        Goes back in time: undoes the later of the two tokens' last merges, and
        asks at each step whether the pair at the boundary would have merged first.
        Of equal merges, the left-most goes first.
        """
        on_right = False
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and (rank < until or rank == until and on_right):
                return False
            left_made, right_made = self.parts.get(left, (-1,)), self.parts.get(right, (-1,))
            if left_made[0] < 0 and right_made[0] < 0:
                return True
            if on_right := right_made[0] >= left_made[0]:
                until, right = right_made[0], right_made[1]
            else:
                until, left = left_made[0], left_made[2]

    def encode(self, words: set[str]) -> dict[str, list[int]]:
        """The ids of each word, spelled in the vocabulary's letters.

        Sorted words are the trie's leaves in depth-first order; `states` is the
        path to the current leaf, and what two words share stays on it.
        """
        out, path, states, width = {}, "", [-1], self.width
        tokens, fits, lengths, longest = self.tokens.get, self.fits, self.lengths, max(self.lengths)
        if len(fits) > 2_000_000:
            fits.clear()
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word) - 1)
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # No token reaches further back than the longest one.
                low = end - longest if end > longest else 0
                prefix = word[low:end] if end < len(word) else word[low:] + self.end
                for length in lengths:
                    start = end - length
                    if start < 0:
                        continue
                    token = tokens(prefix[start - low :])
                    if token is None:
                        continue
                    if not start:
                        break
                    pair = states[start] << 32 | token
                    ok = fits.get(pair)
                    if ok is None:
                        ok = fits[pair] = self._apart(states[start], token)
                    if ok:
                        break
                else:
                    raise ValueError(f"no token of the vocabulary ends {prefix!r}")
                states.append(token)
            path = word[:-1]
            at, ids = len(word), [states.pop()]
            at += len(self.end) - width[ids[0]]
            while at > 0:
                ids.append(states[at])
                at -= width[states[at]]
            out[word] = ids[::-1]
        return out


def trie_encoder(source: str) -> Encoder:
    """An encoder whose new words go through the trie; for vocabularies with an end mark."""
    spec = json.loads(source)
    return Encoder(spec, encode_by_words(spec, TrieEncoder(spec).encode))


def token_strings(source: str) -> list[str]:
    """What each id decodes to, by id."""
    spec = json.loads(source)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    out = [""] * (max(ids.values(), default=-1) + 1)
    for token, i in ids.items():
        out[i] = token
    return out


def encode_decode(docs: DataFrame, source: str) -> DataFrame:
    """Every text's ids and what those ids decode to: doc_id, ids (array), decoded.

    `source` is the text of a tokenizer file with an end mark and no decoder; its
    decoding is the tokens' strings with a space between. A null or empty text has
    no ids and decodes to the empty string. Rows with equal doc_id stay apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def make():
        encode, strings = worker_encoder(shared.value, trie_encoder), token_strings(shared.value)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            flat, ends = encode(batch.column("text"))
            decoded = (" ".join(map(strings.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:]))
            return pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32))),
                    pa.array(decoded, pa.string()),
                ],
                ["doc_id", "ids", "decoded"],
            )

        return work

    return map_batches(docs.select("doc_id", "text"), make, "doc_id long, ids array<int>, decoded string")
