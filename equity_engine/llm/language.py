"""Language identification by prediction by partial matching.

Each language has a context tree: how often each byte followed each context of up
to three bytes. A byte's probability comes from the longest context seen; a byte
that is new there costs an escape and is looked up in the shorter context (method
C). The trees are frozen after training, so the cost of every string seen is worked
out once, and a text's code length is a sum of table entries. The language that
codes a text in the fewest bits is its language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.frames import map_batches
from equity_engine.llm.words import groups, text_buffer

#: Labelled texts that each language's tree learns from.
TRAIN_TEXTS = 400
UNKNOWN = "und"

_SYMBOL = np.full(256, 32, np.uint8)
_SYMBOL[97:123] = np.arange(97, 123)
_SYMBOL[65:91] = np.arange(97, 123)
_SYMBOL[128:] = np.arange(128, 256)


def letters_only(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes in lower case with one space for every run of other characters, and where texts begin."""
    data = _SYMBOL[data]
    if len(data):
        # Capitals of Latin-1 in UTF-8: 0xC3 and a byte below 0x9F.
        data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 0x20
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    keep[at[:-1][at[:-1] < len(data)]] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[at]


def grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each byte, it and the three before it, as one number; a text begins after three spaces."""
    out = data.astype(np.uint32)
    for back in (1, 2, 3):
        before = np.full(len(data), 32, np.uint32)
        before[back:] = data[:-back]
        for near in range(back):
            starts = at[:-1] + near
            before[starts[starts < at[1:]]] = 32
        out |= before << np.uint32(8 * back)
    return out


@dataclass
class Order:
    """What the trees know about contexts of one length: a row of code lengths in bits, one for each language.

    `cost` has the rows of the strings seen, context and next byte, in ascending order of `gram`; `escape` those of
    the contexts, for a byte that no tree has seen there.
    """

    gram: np.ndarray
    cost: np.ndarray
    context: np.ndarray
    escape: np.ndarray


def _places(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each asked value stands among the known ones, and whether it is there."""
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return at, known[at] == asked


@dataclass
class Model:
    """The frozen trees of all languages; `orders[k]` has the contexts of k bytes.

    Only strings that a tree has seen take room, not every byte in every context.
    """

    langs: list[str]
    orders: list[Order]

    def costs(self, gram: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each string after the three before it, in each language."""
        out = np.zeros((len(gram), len(self.langs)), np.float32)
        left = np.arange(len(gram))
        for k in (3, 2, 1, 0):
            order, own = self.orders[k], gram[left] & np.uint32((1 << 8 * (k + 1)) - 1)
            at, there = _places(order.gram, own)
            out[left[there]] += order.cost[at[there]]
            left, own = left[~there], own[~there]
            at, there = _places(order.context, own >> np.uint32(8))
            out[left[there]] += order.escape[at[there]]
        out[left] += 8  # a byte that no training text has
        return out

    def lengths(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits of each text in each language."""
        out = np.zeros((len(at) - 1, len(self.langs)))
        gram, which = np.unique(grams(data, at), return_inverse=True)
        costs = self.costs(gram)
        filled = np.flatnonzero(at[:-1] < at[1:])
        if len(filled):
            for i in range(len(self.langs)):
                out[filled, i] = np.add.reduceat(costs[:, i][which], at[filled], dtype=np.float64)
        return out


def _fit(langs: np.ndarray, gram: np.ndarray, count: np.ndarray) -> Model | None:
    """Code lengths from the count of every string of four bytes in every language; None without any."""
    names, which = np.unique(langs, return_inverse=True)
    if not len(names):
        return None
    orders: list[Order] = []
    for k in range(4):
        seen, own = np.unique(gram & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        counts = np.zeros((len(seen), len(names)), np.float32)
        np.add.at(counts, (own, which), count)
        context, first = np.unique(seen >> 8, return_index=True)
        total, kinds = np.add.reduceat(counts, first), np.add.reduceat((counts > 0).astype(np.float32), first)
        # A language that has never seen the context passes on to the shorter one at no cost.
        every = np.log2(np.maximum(total + kinds, 1))
        escape = every - np.log2(np.maximum(kinds, 1))
        of = np.repeat(np.arange(len(context)), np.diff(np.append(first, len(seen))))
        if k:
            shorter = orders[-1].cost[np.searchsorted(orders[-1].gram, (seen & ((1 << 8 * k) - 1)).astype(np.uint32))]
        else:
            shorter = np.float32(8)
        cost = np.where(counts > 0, every[of] - np.log2(np.maximum(counts, 1)), escape[of] + shorter)
        orders.append(Order(seen.astype(np.uint32), cost.astype(np.float32), context.astype(np.uint32), escape.astype(np.float32)))
    return Model(names.tolist(), orders)


def train(docs: DataFrame, train_texts: int = TRAIN_TEXTS) -> Model | None:
    """Fit the trees on about `train_texts` whole texts of each language, chosen by hash.

    Counting is done by the executors; the driver gets the counts of that sample's four-byte strings.
    """
    labelled = docs.filter("text is not null and lang is not null").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, train_texts / n))])
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(rates, F.col("lang")) * (1 << 20))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, found = np.array(batch.column("lang").to_pylist(), object), []
        for lang in dict.fromkeys(langs):
            texts = batch.column("text").filter(pa.array(langs == lang))
            gram, count = np.unique(grams(*letters_only(*text_buffer(texts))), return_counts=True)
            found.append(pa.table({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram.astype(np.int64), "n": count}))
        return pa.concat_tables(found).combine_chunks().to_batches()[0]

    counts = map_batches(chosen, lambda: work, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    return _fit(np.array(table.column("lang").to_pylist(), object), table.column("gram").to_numpy(), table.column("n").to_numpy())


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, lang_pred, score for every whole text.

    The score is the language's share of probability if all are equally likely. A
    text that is null or has no letter is `und` with score 0, and so is every text
    if there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the training sample's vocabulary of strings

    def make():
        model = shared.value

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, langs, scores = batch.column("text"), [], []
            whole, starts = text_buffer(texts)
            for a, b in groups(np.diff(starts)) if model else ():
                data, at = letters_only(whole[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                bits = model.lengths(data, at)
                ascii_letters = np.concatenate([[0], np.cumsum((data > 96) & (data < 123))])[at]
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                for i in range(b - a):
                    known = ascii_letters[i + 1] > ascii_letters[i] or any(map(str.isalpha, texts[a + i].as_py() or ""))
                    langs.append(model.langs[best[i]] if known else UNKNOWN)
                    scores.append(float(share[i]) if known else 0.0)
            if not model:
                langs, scores = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

        return work

    return map_batches(docs.select("doc_id", "text"), make, "doc_id long, lang_pred string, score double")
