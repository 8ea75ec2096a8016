"""Score texts for toxicity: gradient-boosted trees over a few dense features, with calibrated scores.

The features are rates that hold for texts of any length and language: how dense a
text is in words from a lexicon of insults, how near these stand to a word that
addresses the reader, capitals, punctuation, and words disguised by digits and signs. The
lexicon is learned too: it holds the words that labelled toxic texts have far more often
than the others do. Isotonic regression on texts the trees have not seen turns
their output into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.frames import map_batches, stored
from equity_engine.llm.tokens import _FOLDED
from equity_engine.llm.words import groups, span_hashes, text_buffer, white_space, word_spans

#: Labelled texts that the trees and their calibration learn from, about, and words in the lexicon.
TRAIN_TEXTS, LEXICON_WORDS = 200_000, 2_000
#: A lexicon word occurs in at least so many toxic texts, after so many different words, and by so many standard deviations more often than chance.
LEAST_TEXTS, LEAST_CONTEXTS, LEAST_SURPRISE = 5, 5, 5.5
#: Words that count as near each other.
NEAR = 5

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer eure "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros"
).split()

FEATURES = ["words", "insults", "insult_rate", "insult_weight", "kinds", "addressed", "addresses", "capitals", "marks", "shouts", "disguises", "disguised"]

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[*b"0123456789@$"]] = True
_MARK = ~_LETTER & ~_SIGN & (np.arange(256) > 32) & (np.arange(256) < 127)
#: The letters that digits and signs stand for.
_PLAIN = _FOLDED.copy()
_PLAIN[[*b"013457@$"]] = [*b"oieastas"]


def plain_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word without marks, case and disguise; where each text's words begin; whether a word is disguised.

    A disguised word has digits or signs beside its letters, or marks between them.
    """
    start, end = word_spans(white_space(data), at)
    thrice = np.zeros(len(data), bool)  # a run of signs is decoration, not a disguise
    thrice[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    thrice[:-2] |= thrice[2:]
    thrice[1:-1] |= thrice[2:]
    core = _LETTER[data] | (_SIGN[data] & ~thrice)
    before = np.concatenate([[0], np.cumsum(core)])
    inked = before[end] > before[start]
    start, end = start[inked], end[inked]
    where = np.flatnonzero(core)
    a, b = before[start], before[end]
    letters = np.concatenate([[0], np.cumsum(_LETTER[data[where]])])
    letters = letters[b] - letters[a]
    disguised = (letters > 0) & ((letters < b - a) | (where[b - 1] - where[a] >= b - a)) if len(a) else np.zeros(0, bool)
    return span_hashes(_PLAIN[data[where]], a, b), np.searchsorted(start, at), disguised


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.unique(plain_words(*text_buffer(pa.array(words)))[0])


def learn_lexicon(labelled: DataFrame, most: int = LEXICON_WORDS) -> dict[int, float]:
    """Word hash and weight of the insults among the words of `labelled` (text, toxic), from all its rows.

    The weight is the logarithm of how many times more often toxic texts have the word. Copies of
    one text don't make its words insults: an insult follows many different words.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        toxic, (data, at), found = batch.column("toxic").to_numpy(), text_buffer(batch.column("text")), []
        for a, b in groups(np.diff(at)):
            word, first, _ = plain_words(data[at[a] : at[b]], at[a : b + 1] - at[a])
            text = np.repeat(np.arange(b - a), np.diff(first))
            context = np.left_shift(np.int64(1), (np.append(word[:1], word[:-1]) % np.uint64(63)).astype(np.int64))
            order = np.argsort(word, kind="stable")
            word, text, context = word[order], text[order], context[order] * toxic[a + text[order]]
            if len(word):
                new = np.concatenate([[True], (word[1:] != word[:-1])])
                once = new | np.concatenate([[True], text[1:] != text[:-1]])
                starts, ill = np.flatnonzero(new), toxic[a + text] * once
                found.append([word[starts].view(np.int64), np.add.reduceat(ill, starts), np.add.reduceat(once - ill, starts), np.bitwise_or.reduceat(context, starts)])
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["word", "ill", "well", "contexts"])

    counts = map_batches(labelled.select(F.col("toxic").cast("long"), "text"), lambda: work, "word long, ill long, well long, contexts long")
    counts = counts.groupBy("word").agg(F.sum("ill").alias("ill"), F.sum("well").alias("well"), F.bit_or("contexts").alias("contexts"))
    sizes = labelled.agg(F.sum("toxic").alias("ill"), F.sum(1 - F.col("toxic")).alias("well")).first()
    if not sizes["ill"] or not sizes["well"]:
        return {}
    expected = (F.col("ill") + F.col("well")) * (sizes["ill"] / (sizes["ill"] + sizes["well"]))
    weight = F.log((F.col("ill") + 0.5) / (sizes["ill"] + 1)) - F.log((F.col("well") + 0.5) / (sizes["well"] + 1))
    surprise = (F.col("ill") - expected) / F.sqrt(expected)
    often = (F.col("ill") >= LEAST_TEXTS) & (F.bit_count("contexts") >= LEAST_CONTEXTS) & (surprise >= LEAST_SURPRISE)
    found = counts.filter(often & (weight > 0)).select("word", weight.alias("weight"), surprise.alias("surprise"))
    return {r["word"]: r["weight"] for r in found.orderBy(F.desc("surprise"), "word").limit(most).collect()}


def features(docs: DataFrame, lexicon: dict[int, float], *keep: str) -> DataFrame:
    """`keep` and FEATURES of every whole text; a null text counts as empty."""
    insults = np.array(sorted(np.array(list(lexicon), np.int64).view(np.uint64).tolist()), np.uint64)
    weights = np.array([lexicon[int(h)] for h in insults.view(np.int64)] + [0.0])
    address = _word_hashes(SECOND_PERSON)

    def measure(data: np.ndarray, at: np.ndarray) -> np.ndarray:
        def total(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(flags) + 1, np.int32 if flags.dtype == bool else float)
            np.cumsum(flags, out=sums[1:])
            return np.diff(sums[first])

        word, first, disguised = plain_words(data, at)
        place = np.searchsorted(insults, word)
        insult = np.append(insults, np.uint64(0))[place] == word if len(insults) else np.zeros(len(word), bool)
        you = np.isin(word, address)
        text = np.repeat(np.arange(len(at) - 1), np.diff(first))
        # Words of other texts lie farther away than any near one.
        spot = np.arange(len(word)) + text * (NEAR + 1)
        yours = np.concatenate([[-NEAR - 1], spot[you], [len(word) + (len(at) + 1) * (NEAR + 1)]])
        after = np.searchsorted(yours, spot[insult])
        near = np.zeros(len(word), bool)
        near[np.flatnonzero(insult)] = np.minimum(spot[insult] - yours[after - 1], yours[after] - spot[insult]) <= NEAR
        kinds = np.unique(np.stack([text[insult], place[insult]]), axis=1)[0]
        words, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(at), 1)
        insulted = total(insult, first)
        upper, mark, letter = (data > 64) & (data < 91), _MARK[data], _LETTER[data]
        columns = [
            np.log1p(np.diff(first)), np.log1p(insulted), insulted / words, total(weights[place] * insult, first) / np.maximum(insulted, 1),
            np.bincount(kinds, minlength=len(at) - 1), np.log1p(total(near, first)), total(you, first) / words,
            total(upper, at) / np.maximum(total(letter, at), 1), total(mark, at) / size, total((data == 33) | (data == 63), at) / words,
            total(disguised, first) / words, np.log1p(total(disguised & insult, first)),
        ]
        return np.stack(columns)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, at = text_buffer(batch.column("text"))
        found = np.concatenate([measure(data[at[a] : at[b]], at[a : b + 1] - at[a]) for a, b in groups(np.diff(at))], axis=1)
        return pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], *[pa.array(c) for c in found]], [*keep, *FEATURES])

    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"{c} double" for c in FEATURES])
    return map_batches(docs.select(*keep, "text"), lambda: work, schema)


@dataclass
class Model:
    """A lexicon, the trees over the features and the calibration of their output; without trees, all texts score `constant`."""

    lexicon: dict[int, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0


def _raw(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    found = trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    return found.withColumn("raw", F.round(vector_to_array("probability")[1], 4))


def train(docs: DataFrame, labels: DataFrame, train_texts: int = TRAIN_TEXTS) -> Model:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) mark 0 or 1; 1 wins if both.

    At most about `train_texts` labels, chosen by a hash of doc_id, are used, so they can be sent to
    where the texts are. Three quarters of the texts fit the trees and one the calibration, copies
    of a text being on one side. Null texts and labels are left out. Without toxic or without
    other texts, every text scores 1 or 0.
    """
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, train_texts / max(labels.count(), 1))
    chosen = F.broadcast(labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))
    labelled = docs.select("doc_id", "text").filter("text is not null").join(chosen, "doc_id").select("text", "toxic")
    kinds = [r["toxic"] for r in labelled.select("toxic").distinct().collect()]
    if len(kinds) < 2:
        return Model({}, constant=float(sum(kinds)))
    lexicon = learn_lexicon(labelled)
    parted = labelled.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4)))
    rows = stored(features(parted, lexicon, "toxic", "part"), "toxicity-rows")
    fit, check = rows.filter("part > 0"), rows.filter("part = 0")
    if fit.agg(F.count_distinct("toxic")).first()[0] < 2 or check.agg(F.count_distinct("toxic")).first()[0] < 2:
        fit = check = rows  # too few to part
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(fit)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=1).fit(assembled)
    steps = _raw(check, trees).groupBy("raw").agg(F.avg("toxic").alias("label"), F.count("*").cast("double").alias("weight"))
    calibration = IsotonicRegression(featuresCol="raw", weightCol="weight", predictionCol="score").fit(steps)
    return Model(lexicon, trees, calibration)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, the probability that a text is toxic, for every whole text; null counts as empty."""
    if model.trees is None:
        return docs.select("doc_id", F.lit(model.constant).alias("score"))
    found = model.calibration.transform(_raw(features(docs, model.lexicon, "doc_id"), model.trees))
    return found.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
