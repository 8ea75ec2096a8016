"""Recover who speaks in each turn of a conversation, and render its turns in one format.

A hidden Markov model has the roles as states. What it sees of a turn is the speaker
marker its text begins with, if any, its length, and whether it ends in a question.
Viterbi's algorithm finds the likeliest roles of a whole conversation. Long ones are
cut into stretches: for each, the best score from every role before it to every role
at its end is all that the others need to know, so no task holds more than a stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.frames import map_batches, running_total, stored

#: Turns in a stretch, and what names one in a conversation: a range of turn numbers and a place in it.
STRETCH, PART = 256, "struct<range:long,stretch:long>"
#: The names that speakers of a role go by, besides the role's own.
SPEAKERS = {"user": ["human", "customer", "q"], "assistant": ["bot", "ai", "agent", "a"]}
_NAME = "(system|user|assistant|" + "|".join(name for names in SPEAKERS.values() for name in names) + ")"
#: A speaker marker at the start of a text; an opening sign needs its closing one:
#: `User:` or `### Human:`, `**Assistant**:`, `**Assistant:**`, `[system]`, `<|user|>`, `<user>`.
FORMS = [rf"{_NAME}\s*:", rf"\*\*{_NAME}\*\*:?", rf"\*\*{_NAME}:\*\*", rf"\[{_NAME}\]:?", rf"<\|{_NAME}\|>", rf"<{_NAME}>"]
MARKER = rf"(?i)^\s*(?:#+\s*)?(?:{'|'.join(FORMS)})\s*"


def speaker(text: Column) -> Column:
    """The name in a text's speaker marker, in lower case; empty without one."""
    return F.lower(F.concat(*[F.regexp_extract(text, MARKER, i + 1) for i in range(len(FORMS))]))


def without_marker(text: Column, role: Column) -> Column:
    """The text without its speaker marker, if that names the role. Any other is part of what was said."""
    aliases = F.create_map(*[F.lit(x) for role, names in SPEAKERS.items() for name in names for x in (name, role)])
    name = speaker(text)
    return F.when(F.coalesce(F.try_element_at(aliases, name), name) == F.lower(role), F.regexp_replace(text, MARKER, "")).otherwise(text)


def observed(text: Column) -> Column:
    """What the model sees of a turn, one text for each feature."""
    text = F.coalesce(text, F.lit(""))
    return F.array(
        F.concat(F.lit("marker "), speaker(text)),
        F.concat(F.lit("length "), F.floor(F.log2(F.char_length(text) + 1)).cast("string")),
        F.concat(F.lit("asks "), F.rtrim(text).endswith("?").cast("string")),
    )


@dataclass
class Model:
    """Log probabilities: roles at the start, from role to role, and of each feature in each role."""

    roles: list[str]
    start: np.ndarray
    step: np.ndarray
    seen: dict[str, np.ndarray]
    new: np.ndarray

    def emissions(self, turns: list[list[str]]) -> np.ndarray:
        return np.array([sum(self.seen.get(x, self.new) for x in turn) for turn in turns]).reshape(len(turns), -1)


def train(turns: DataFrame) -> Model | None:
    """Count roles, their order and their features over all labelled turns; None if none is labelled."""
    known = turns.filter("role is not null and turn is not null").select("conv_id", "turn", "role", observed(F.col("text")).alias("sees"))
    features = known.select("role", F.explode("sees").alias("x")).groupBy("role", "x").count().collect()  # a few for each role
    roles = sorted({r["role"] for r in features})
    if not roles:
        return None
    spoken = known.select("conv_id", "turn", "role").distinct()
    before = spoken.select(F.col("conv_id").alias("c"), (F.col("turn") + 1).alias("t"), F.col("role").alias("earlier"))
    pairs = spoken.join(before, (F.col("conv_id") == F.col("c")) & (F.col("turn") == F.col("t")), "left")
    number, n = {role: i for i, role in enumerate(roles)}, len(roles)
    step, start = np.full((n, n), 0.1), np.full(n, 0.1)
    for r in pairs.groupBy("earlier", "role").count().collect():
        if r["earlier"] is None:
            start[number[r["role"]]] += r["count"]
        else:
            step[number[r["earlier"]], number[r["role"]]] += r["count"]
    seen: dict[str, np.ndarray] = {}
    for r in features:
        seen.setdefault(r["x"], np.full(n, 0.5))[number[r["role"]]] += r["count"]
    total = sum(seen.values()) / 3
    log = np.log
    return Model(roles, log(start / start.sum()), log(step / step.sum(axis=1, keepdims=True)), {x: log(v / total) for x, v in seen.items()}, log(0.5 / total))


def crossing(model: Model, turns: list[list[str]], first: bool) -> np.ndarray:
    """The best score from each role before a stretch to each role at its end."""
    emissions = model.emissions(turns)
    best = (np.tile(model.start, (len(model.roles), 1)) if first else model.step) + emissions[0]
    for emission in emissions[1:]:
        best = (best[:, :, None] + model.step).max(axis=1) + emission
    return best


def likeliest(model: Model, turns: list[list[str]], before: int, last: int) -> list[int]:
    """The best roles of a stretch, given the role before it (-1: none) and its last one."""
    emissions, back = model.emissions(turns), []
    best = (model.start if before < 0 else model.step[before]) + emissions[0]
    for emission in emissions[1:]:
        scores = best[:, None] + model.step
        back.append(scores.argmax(axis=0))
        best = scores.max(axis=0) + emission
    path = [last]
    for pointers in reversed(back):
        path.append(int(pointers[path[-1]]))
    return path[::-1]


def assign_roles(turns: DataFrame, model: Model | None) -> DataFrame:
    """conv_id, turn, role, rendered: every turn with its likeliest role, in one format.

    `turns` has conv_id, turn and text; any other role given is not looked at. The
    rendered turn is `<|role|>`, a line end, the text without a speaker marker that names the role, and
    `<|end|>`. Turns without a number come last, repeated rows are one turn, and a null
    text is empty. Without a model the result is empty.
    """
    rows = turns.select("conv_id", "turn", "text", F.xxhash64("text").alias("digest")).distinct()
    if model is None:
        return rows.select("conv_id", "turn", F.lit("").alias("role"), F.lit("").alias("rendered")).limit(0)
    span = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(1 << 40)).alias("range")
    seen = rows.select("conv_id", "turn", "digest", observed(F.col("text")).alias("sees"), F.lit(1).alias("one"), span)
    # Many rows can share a turn number or have none, so rows are counted within a range of numbers, in slices of their digests.
    slices = F.pmod(F.coalesce("turn", F.lit(0)), F.lit(STRETCH)) * 4096 + F.shiftright("digest", 52) + 2048
    seen = running_total(seen, "one", ["conv_id", "range"], slices, ["turn", "digest"], "before")
    part = F.struct("range", F.floor(F.col("before") / STRETCH).alias("stretch")).alias("part")
    place = F.struct("turn", "digest", "sees")
    parts = stored(seen.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(place)).alias("turns")), "conversation-parts")
    first = parts.groupBy(F.col("conv_id").alias("c")).agg(F.min("part").alias("first"))
    parts = parts.join(first, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")
    shared = turns.sparkSession.sparkContext.broadcast(model)  # a few numbers for each role
    roles = model.roles

    def cross(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, out = shared.value, []
        for part, first, own in zip(*(batch.column(c).to_pylist() for c in ("part", "first", "turns"))):
            out.append(crossing(model, [t["sees"] for t in own], part == first).ravel().tolist())
        return pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), pa.array(out, pa.list_(pa.float64()))], ["conv_id", "part", "scores"])

    scores = map_batches(parts, lambda: cross, f"conv_id long, part {PART}, scores array<double>")
    scores = scores.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "scores"))).alias("parts"))

    def join_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: list[tuple] = []
        for conv_id, own in zip(batch.column("conv_id").to_pylist(), batch.column("parts").to_pylist()):
            best, back = np.zeros(len(roles)), []
            for p in own:
                reach = best[:, None] + np.array(p["scores"]).reshape(len(roles), -1)
                back.append(reach.argmax(axis=0))
                best = reach.max(axis=0)
            last = int(best.argmax())
            for i in range(len(own) - 1, -1, -1):
                before = int(back[i][last])
                out.append((conv_id, own[i]["part"], before if i else -1, last))
                last = before
        types = [pa.int64(), pa.struct({"range": pa.int64(), "stretch": pa.int64()}), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["c", "p", "before", "last"])

    ends = map_batches(scores, lambda: join_up, f"c long, p {PART}, before int, last int")
    known = parts.join(ends, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, out = shared.value, []
        for conv_id, own, before, last in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns", "before", "last"))):
            path = likeliest(model, [t["sees"] for t in own], before, last)
            out += [(conv_id, t["turn"], t["digest"], roles[i]) for t, i in zip(own, path)]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["c", "t", "d", "role"])

    said = map_batches(known.select("conv_id", "turns", "before", "last"), lambda: decode, "c long, t long, d long, role string")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("turn").eqNullSafe(F.col("t")) & (F.col("digest") == F.col("d"))
    text = without_marker(F.coalesce("text", F.lit("")), F.col("role"))
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), text, F.lit("<|end|>"))
    return rows.join(said, same).select("conv_id", "turn", "role", rendered.alias("rendered"))
