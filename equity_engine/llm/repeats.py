"""Remove every stretch of bytes that a corpus repeats: substrings of a given length that start in two places.

This finds what a suffix array of all texts would show as neighbours with a common
prefix of that length, without sorting all suffixes. Each substring has one anchor,
the least hashed short string in it, which depends on its bytes alone; so equal
substrings have equal anchors at equal distance. Anchors are a sparse sample of all
places. Those that occur once are ruled out, and the suffixes near the others are
put in buckets by anchor and compared one bucket at a time. An anchor in many
different contexts, such as a common footer, would outgrow a bucket: the substrings around it
are counted by their hashes instead, over all tasks, and in blocks of neighbours, so
that only the ends of a repeated stretch are looked at one substring at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.frames import column_bytes, map_batches, stored
from equity_engine.llm.words import POWERS, mixed, text_buffer

#: Bytes of an anchor; bytes worked on at a time; contexts in a bucket, about; most different contexts of an anchor that is compared in one.
ANCHOR, CHUNK, BUCKET, CROWD = 64, 1 << 19, 10_000, 1_000
#: Neighbouring starts that are counted together around an anchor with more contexts.
STEP = 8


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` bytes at every place."""
    up, down = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> list[np.ndarray]:
    """Anchor hash, text, and first and last start of the substrings of `length` bytes that share the anchor."""
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 4]
    for a in range(0, len(data) - length + 1, CHUNK):
        part = data[a : a + CHUNK + length - 1]
        hashes = rolling(part, ANCHOR)
        bits = np.uint64(len(hashes).bit_length())
        low, width = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), 1
        while width < length - ANCHOR + 1:
            step = min(width, length - ANCHOR + 1 - width)
            low, width = np.minimum(low[:-step], low[step:]), width + step
        start = np.arange(a, a + len(low))
        text = np.searchsorted(at, start, "right") - 1
        inside = np.flatnonzero(start + length <= at[text + 1])
        place = (low[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (np.diff(inside) != 1)
        first = np.flatnonzero(new)
        last = np.append(first, len(place))[1:] - 1
        own = text[inside[first]]
        found.append([hashes[place[first]].view(np.int64), own, start[inside[first]] - at[own], start[inside[last]] - at[own]])
    return [np.concatenate(c) for c in zip(*found)]


def repeated_starts(contexts: list[bytes], copies: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For each context, the runs of starts whose substring occurs more than once among all."""
    sizes = np.array([len(c) for c in contexts])
    hashes = rolling(np.frombuffer(b"".join(contexts), np.uint8), length)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(contexts)), sizes - length + 1)
    own_start = np.concatenate([[0], np.cumsum(sizes - length + 1)])
    start = np.arange(len(owner)) - own_start[owner]
    _, which = np.unique(hashes[(ends - sizes)[owner] + start], return_inverse=True)
    often = np.bincount(which, np.array(copies)[owner])[which] > 1
    out: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for i in range(len(contexts)):
        if often[own_start[i] : own_start[i + 1]].any():
            own = np.concatenate([[0], often[own_start[i] : own_start[i + 1]], [0]]).astype(np.int8)
            step = np.diff(own)
            out[i] = list(zip(np.flatnonzero(step == 1).tolist(), np.flatnonzero(step == -1).tolist()))
    return out


def start_blocks(contexts: list[bytes], anchor: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of up to STEP neighbouring starts: their context, first start, core, kind, and every start's hash with each block's first.

    Blocks are laid out from the anchor, so equal substrings lie at the same place of their
    blocks. The core is the part that all substrings of a block share; blocks are of one kind if
    all their substrings are equal. Both are given as hashes.
    """
    sizes = np.array([len(c) for c in contexts])
    data, begin = np.frombuffer(b"".join(contexts), np.uint8), np.cumsum(sizes) - sizes
    # The first place of the anchor in each context.
    at = np.flatnonzero(rolling(data, ANCHOR) == np.repeat(anchor, sizes)[: len(data) - ANCHOR + 1])
    own = np.searchsorted(begin, at, "right") - 1
    whole = at + ANCHOR <= (begin + sizes)[own]
    place = at[whole][np.unique(own[whole], return_index=True)[1]] - begin
    count = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), count)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    hashes = rolling(data, length)[begin[owner] + start]
    block, inside = np.divmod(start - place[owner] + length - ANCHOR, STEP)
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (block[1:] != block[:-1])
    first = np.flatnonzero(new)
    owner, block, low = owner[first], block[first], start[first]
    core = rolling(data, length - STEP + 1)[begin[owner] + low - inside[first] + STEP - 1]
    core = mixed(core + anchor[owner] * np.uint64(2 * STEP + 1) + block.astype(np.uint64))
    weights = mixed(np.arange(1, STEP + 1, dtype=np.uint64)) | np.uint64(1)
    return owner, low, core, mixed(np.add.reduceat(hashes * weights[inside], first) + core), hashes, first


def _crowded_runs(kinds: DataFrame, length: int) -> DataFrame:
    """a, d, low, high: the runs of repeated starts in each context, however many contexts an anchor has.

    Blocks of starts are counted by kind. Substrings are looked at one by one only where blocks of
    several kinds have a core in common, and once for each kind.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        anchor = batch.column("anchor").to_numpy().view(np.uint64)
        owner, low, core, kind, hashes, first = start_blocks(column_bytes(batch, "context"), anchor, length)
        own = [batch.column(c).take(pa.array(owner)) for c in ("anchor", "digest", "copies")]
        starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(hashes)), pa.int32()), pa.array(hashes.view(np.int64)))
        columns = [*own, pa.array(low), pa.array(core.view(np.int64)), pa.array(kind.view(np.int64)), starts]
        return pa.RecordBatch.from_arrays(columns, ["a", "d", "copies", "low", "core", "kind", "starts"])

    blocks = map_batches(kinds, lambda: cut, "a long, d long, copies long, low long, core long, kind long, starts array<long>")
    each = blocks.groupBy("core", "kind").agg(F.sum("copies").alias("n"), F.first("starts").alias("starts"))
    mixed_cores = each.groupBy(F.col("core").alias("of")).count().filter("count > 1")
    single = each.join(mixed_cores, F.col("core") == F.col("of"), "left_semi").select("kind", "n", F.posexplode("starts").alias("i", "hash"))
    often = single.groupBy(F.col("hash").alias("same")).agg(F.sum("n").alias("all")).filter("all > 1")
    some = single.filter("n = 1").join(often, F.col("hash") == F.col("same"), "left_semi").select("kind", "i", (F.col("i") + 1).alias("j"))
    whole = each.filter("n > 1").select("kind", F.lit(0).alias("i"), F.size("starts").alias("j"))
    repeated = whole.union(some).groupBy(F.col("kind").alias("like")).agg(F.collect_list(F.struct("i", "j")).alias("parts"))  # STEP at most
    found = blocks.select("a", "d", "low", "kind").join(repeated, F.col("kind") == F.col("like")).groupBy("a", "d")
    found = found.agg(F.collect_list(F.struct("low", "parts")).alias("blocks"))

    def join_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, low, high = [], [], []
        for i, blocks in enumerate(batch.column("blocks").to_pylist()):
            end = -1
            for a, b in sorted((x["low"] + part["i"], x["low"] + part["j"]) for x in blocks for part in x["parts"]):
                if a == end:
                    high[-1] = b
                else:
                    own.append(i)
                    low.append(a)
                    high.append(b)
                end = b
        columns = [batch.column(c).take(pa.array(own, pa.int64())) for c in ("a", "d")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["a", "d", "low", "high"])

    return map_batches(found, lambda: join_up, "a long, d long, low long, high long")


def _contexts(docs: DataFrame, length: int) -> DataFrame:
    """anchor, crowded, doc_id, start, context: the bytes around every anchor that occurs more than once."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, at = text_buffer(batch.column("text"))
        anchor, text, first, last = anchors(data, at, length)
        arrays = [pa.array(anchor), pa.array(batch.column("doc_id").to_numpy()[text]), pa.array(first), pa.array(last)]
        return pa.RecordBatch.from_arrays(arrays, ["anchor", "doc_id", "first", "last"])

    found = stored(map_batches(docs, lambda: find, "anchor long, doc_id long, first long, last long"), "anchors")
    common = found.groupBy(F.col("anchor").alias("key")).count().filter("count > 1").select("key", (F.col("count") > CROWD).alias("crowded"))
    near = found.join(common, F.col("anchor") == F.col("key")).groupBy(F.col("doc_id").alias("of"))
    near = near.agg(F.collect_list(F.struct("anchor", "crowded", "first", "last")).alias("spans"))  # no more than a text's length

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: list[tuple] = []
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), column_bytes(batch, "text"), batch.column("spans").to_pylist()):
            spans.sort(key=lambda s: s["first"])
            out += [(s["anchor"], s["crowded"], doc_id, s["first"], text[s["first"] : s["last"] + length]) for s in spans]
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["anchor", "crowded", "doc_id", "start", "context"])

    rows = docs.join(near, F.col("doc_id") == F.col("of")).select("doc_id", "text", "spans")
    return map_batches(rows, lambda: cut, "anchor long, crowded boolean, doc_id long, start long, context binary")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, kept (binary), n_bytes, n_removed, n_spans: each text without its repeated bytes.

    A byte goes if any substring of `length` bytes over it also starts elsewhere, in
    the same text or another; all are judged on the texts as given. `n_spans` counts
    the stretches taken out. A null text counts as empty. doc_id must be unique and not
    null; `length` must be at least ANCHOR bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(_contexts(texts, length).withColumn("digest", F.xxhash64("context")), "contexts")
    # Copies are compared once, so only different contexts can fill a bucket. At most one anchor in CROWD contexts is full.
    full = found.filter("crowded").groupBy(F.col("anchor").alias("full")).agg(F.count_distinct("digest").alias("n")).filter(F.col("n") > CROWD)
    marked = found.drop("crowded").join(F.broadcast(full), F.col("anchor") == F.col("full"), "left").withColumn("crowded", F.col("full").isNotNull())
    kinds = marked.groupBy("anchor", "crowded", "digest").agg(F.first("context").alias("context"), F.count("*").alias("copies"))
    buckets = found.count() // BUCKET + 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        runs = repeated_starts(table.column("context").to_pylist(), table.column("copies").to_pylist(), length)
        own = [i for i, r in enumerate(runs) for _ in r]
        first, last = (pa.array([r[k] for some in runs for r in some], pa.int64()) for k in (0, 1))
        return pa.table({"a": table.column("anchor").take(pa.array(own, pa.int64())), "d": table.column("digest").take(pa.array(own, pa.int64())), "low": first, "high": last})

    bucketed = kinds.filter("not crowded").drop("crowded").withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
    runs = bucketed.groupBy("bucket").applyInArrow(compare, "a long, d long, low long, high long")
    runs = runs.union(_crowded_runs(kinds.filter("crowded"), length))
    spans = found.select("anchor", "digest", "doc_id", "start").join(runs, (F.col("anchor") == F.col("a")) & (F.col("digest") == F.col("d")))
    spans = spans.groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct((F.col("start") + F.col("low")).alias("a"), (F.col("start") + F.col("high") + length - 1).alias("b"))).alias("spans")
    )

    def take_out(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), column_bytes(batch, "text"), batch.column("spans").to_pylist()):
            kept, at, gone, count = [], 0, 0, 0
            for span in sorted(spans or [], key=lambda s: s["a"]):
                if span["a"] > at or not count:
                    kept.append(text[at : span["a"]])
                    count, at = count + 1, span["a"]
                gone += max(0, span["b"] - at)
                at = max(at, span["b"])
            out.append((doc_id, b"".join([*kept, text[at:]]), len(text), gone, count))
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    rows = texts.join(spans, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "spans")
    return map_batches(rows, lambda: take_out, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
