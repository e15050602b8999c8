"""Score texts with a probabilistic suffix tree over words.

The tree predicts each word from the longest context it has kept, down to none. Contexts grow
word by word while they occur often enough, up to a given length. A context
is kept if it occurs often enough and if a divergence test shows that it changes what
follows, compared with the context one word shorter. Each kept context holds counts of the
words that follow it; the rest of its mass goes to the shorter context, down to add-one
word frequencies at the root.

The log probability of a text is a sum over its word runs: each run in the tree adds what it
changes, as a context or as a context with the word that follows. So the tree is a table of
runs with their weights, as large as the corpus makes it, and scoring is a join. Only the
most frequent runs are also held by every task, which saves moving them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsurge.llm.repeats import KeyFilter, repeated_keys
from gridsurge.llm.words import SPACED, mix, run_starts, word_slices
from gridsurge.session import brief_shuffles, checkpoint_root, packed

#: Stands for the end of a text, which counts as a token.
END = np.uint64(0x5E4D)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TreeParams:
    """``least_count`` occurrences make a context, or a context with the word that follows,
    part of the tree. ``divergence`` is the information (nats per token) a context must add.
    ``unseen`` is added to the mass left for shorter ones. ``longest`` is the number of words in the
    longest contexts; each further word adds about a tenth of what the one before it did. Runs
    with more than the share ``held`` of all tokens are held by every task; this changes no result.
    """

    least_count: int = 3
    divergence: float = 0.02
    unseen: float = 1.0
    longest: int = 4
    held: float = 1e-6


class HashIndex:
    """Finds the position of 64-bit keys in an array, for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        left, at = np.arange(len(keys)), self._home(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            placed = self.slots[at] == left
            left, at = left[~placed], (at[~placed] + 1) & (len(self.slots) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 if absent."""
        out = np.full(len(keys), -1, np.int32)
        left, at = np.arange(len(keys)), self._home(keys)
        while len(left) and len(self.keys):
            held = self.slots[at]
            out[left] = held
            wrong = (held >= 0) & (self.keys[held] != keys[left])
            left, at = left[wrong], (at[wrong] + 1) & (len(self.slots) - 1)
            out[left] = -1
        return out


def _tokens(texts: pa.Array):
    """Token hashes with the end of each text, as (first row, tokens, row bounds) per slice."""
    for part in word_slices(texts, SPACED):
        yield part.first, np.insert(part.hashes, part.bounds[1:], END), part.bounds + np.arange(part.rows + 1)


def run_keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Key of each run from the keys of the runs without its last and without its first word."""
    return mix(mix(first) * _FACTOR + last)


@dataclass
class SuffixTree:
    """``levels`` holds, per context length, every run (``key``) of a context (``prefix``) and a
    word with its count ``n``, the context's ``total``, its probability ``chance`` and the one after the shorter context
    (``shorter``); ``spare`` is the share a kept context leaves to the shorter one, else null. One run of each context ``leads``.
    ``weights`` has what each word or run adds to the score of a text, with word frequencies alone
    (``base``) and beyond (``extra``); the rows of a ``key`` add up.
    """

    params: TreeParams
    tokens: int
    distinct: int
    levels: list[DataFrame]
    weights: DataFrame

    @property
    def root_total(self) -> float:
        return float(self.tokens + self.distinct + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences (``n``) of every ``token`` hash in the ``text`` column, ends included."""

    def scan(batches):
        for batch in batches:
            for _, tokens, _ in _tokens(batch.column(0)):
                found, counts = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["token", "n"])

    return texts.select("text").mapInArrow(scan, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _common_runs(texts: DataFrame, length: int, frequent: KeyFilter, least: int, longest: int | None = None) -> DataFrame:
    """Counts per part of the texts (``words``, ``prefix``, ``suffix``, ``n``) of the runs that occur ``least`` times, and of few others.

    They have ``length`` tokens, or up to ``longest``; ``words`` is the number of tokens before the last. A run is no more
    frequent than its parts, so only runs are looked at whose parts of ``length`` - 1 tokens are all ``frequent``.
    """
    longest = longest or length
    held = texts.sparkSession.sparkContext.broadcast(frequent)

    def runs(batch):
        for _, keys, bounds in _tokens(batch.column(0)):
            for _ in range(length - 2):
                keys = run_keys(keys[:-1], keys[1:])
            common = held.value.may_hold(keys)
            for size in range(length, longest + 1):
                common = common[:-1] & common[1:]
                starts = run_starts(bounds, size)
                starts = starts[common[starts]]
                yield size - 1, keys[starts], keys[starts + 1]
                if size < longest:
                    keys = run_keys(keys[:-1], keys[1:])

    often = texts.sparkSession.sparkContext.broadcast(
        repeated_keys(texts.select("text"), lambda batch: (run_keys(first, last) for _, first, last in runs(batch)), least))

    def scan(batches):
        for batch in batches:
            for words, first, last in runs(batch):
                keys = run_keys(first, last)
                kept = np.flatnonzero(often.value.may_hold(keys))
                _, at, counts = np.unique(keys[kept], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(at), words, np.int32)), pa.array(first[kept[at]].view(np.int64)),
                    pa.array(last[kept[at]].view(np.int64)), pa.array(counts)], ["words", "prefix", "suffix", "n"])

    return texts.select("text").mapInArrow(scan, "words int, prefix long, suffix long, n long")


def _count_runs(texts: DataFrame, length: int, frequent: KeyFilter, least: int, longest: int | None = None) -> DataFrame:
    """Runs of ``length`` to ``longest`` tokens that occur ``least`` times: ``words``, ``key``, ``prefix``, ``suffix``, ``n``."""

    def name(batches):
        for batch in batches:
            first, last = (batch.column(c).to_numpy().view(np.uint64) for c in (1, 2))
            yield pa.RecordBatch.from_arrays([pa.array(run_keys(first, last).view(np.int64)), *batch.columns], ["key", *batch.schema.names])

    return (_common_runs(texts, length, frequent, least, longest).groupBy("words", "prefix", "suffix")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least).mapInArrow(name, "key long, words int, prefix long, suffix long, n long"))


def fit_tree(texts: DataFrame, vocabulary: DataFrame, params: TreeParams = TreeParams()) -> SuffixTree:
    """Grow a tree from all rows of ``text``; ``vocabulary`` is their ``count_words``."""
    checkpoint_root(texts.sparkSession)
    distinct, tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tree = SuffixTree(params, tokens, distinct, [], vocabulary)
    below = vocabulary.where(F.col("n") >= params.least_count).select(
        F.col("token").alias("key"), "n", ((F.col("n") + 1) / F.lit(tree.root_total)).alias("chance"))
    tree.weights = vocabulary.select(F.col("token").alias("key"), "n", F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("extra"))
    for length in range(1, params.longest + 1):
        if length == 1:
            runs = _count_runs(texts, 2, KeyFilter(below), params.least_count)
        else:
            if length == 2:  # all longer runs are made of frequent pairs
                longer = packed(_count_runs(texts, 3, KeyFilter(below), params.least_count, params.longest + 1))
            runs = longer.where(F.col("words") == length)
        runs = (runs.join(below.select(F.col("key").alias("suffix"), F.col("chance").alias("shorter")), "suffix")
                .join(below.select(F.col("key").alias("prefix"), F.col("n").alias("total")), "prefix"))
        share, context = F.col("n") / F.col("total"), Window.partitionBy("prefix")
        gain = F.sum(share * F.log(share / F.col("shorter"))).over(context)
        spare = (F.col("total") - F.sum("n").over(context) + params.unseen) / (F.col("total") + params.unseen)
        chance = F.col("n") / (F.col("total") + params.unseen) + F.col("spare") * F.col("shorter")
        leads = F.col("key") == F.min("key").over(context)
        level = runs.withColumns({"spare": F.when(gain >= params.divergence, spare), "leads": leads}).select(
            "key", "prefix", "leads", "total", "n", "shorter", "spare", F.coalesce(chance, "shorter").alias("chance")).transform(packed)
        if not level.count():  # longer runs are no more frequent
            break
        tree.levels.append(level)
        none = F.lit(0.0).alias("base")
        run = F.struct("key", "n", none, F.log10(F.col("chance") / F.col("shorter") / F.col("spare")).alias("extra"))
        prefix = F.struct(F.when(F.col("leads"), F.col("prefix")).alias("key"), F.col("total").alias("n"), none, F.log10("spare").alias("extra"))
        tree.weights = tree.weights.unionAll(level.where("spare is not null").select(F.inline(F.array(run, prefix))).where("key is not null"))
        below = level.select("key", "n", "chance")
    return tree


#: Rarer runs are looked up in parts of about so many keys.
PART_KEYS = 1 << 20
#: Texts and the runs to look up for them that a task gathers before it passes them on.
GATHERED = 1_000_000

_PARCEL = "part long, chunk long, data binary"
_WEIGHT = np.dtype([("key", "u8"), ("base", "f8"), ("extra", "f8")])
_ASKED = np.dtype([("key", "u8"), ("row", "u4")])
_SUMS = np.dtype([("row", "u4"), ("known", "u4"), ("base", "f8"), ("extra", "f8")])


def _records(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    out = np.empty(len(columns[0]), kind)
    for name, column in zip(kind.names, columns):
        out[name] = column
    return out


def _parcels(records: np.ndarray, bits: int, chunk: int) -> pa.RecordBatch:
    """The records as bytes, one row per part of the key space (the first ``bits`` of the keys)."""
    part = (records["key"] >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    offsets = pa.py_buffer((records.itemsize * np.append(starts, len(records))).astype(np.int32))
    data = pa.Array.from_buffers(pa.binary(), len(parts), [None, offsets, pa.py_buffer(records[order].tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.full(len(parts), chunk)), data], ["part", "chunk", "data"])


def _opened(batches):
    for batch in batches:
        for part, chunk, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            yield part, chunk, data.as_buffer()


def _weight_parcels(weights: DataFrame, bits: int) -> DataFrame:
    def scan(batches):
        held, count = [], 0
        for batch in batches:
            held.append(_records(_WEIGHT, batch.column(0).to_numpy().view(np.uint64), *(c.to_numpy() for c in batch.columns[1:])))
            count += batch.num_rows
            if count >= GATHERED:
                yield _parcels(np.concatenate(held), bits, -1)
                held, count = [], 0
        if count:
            yield _parcels(np.concatenate(held), bits, -1)

    return weights.select("key", "base", "extra").mapInArrow(scan, _PARCEL)


def _look_up(batches):
    """Sums per text of the weights of its runs; parcels come by part, weights (chunk -1) before the runs of texts."""
    own, held, keys = None, [], None
    for part, chunk, data in _opened(batches):
        if part < 0:  # texts
            yield pa.RecordBatch.from_pydict({"part": [part], "chunk": [chunk], "data": [data.to_pybytes()]})
            continue
        if part != own:
            own, held, keys = part, [], None
        if chunk < 0:
            held.append(np.frombuffer(data, _WEIGHT))
            continue
        if keys is None:
            weights = np.concatenate(held or [np.empty(0, _WEIGHT)])
            keys, at = np.unique(weights["key"], return_inverse=True)
            base, extra = (np.bincount(at, weights[c], len(keys)) for c in ("base", "extra"))
            held = []
        asked = np.frombuffer(data, _ASKED)
        at = np.searchsorted(keys, asked["key"])
        found = np.flatnonzero(at < len(keys))
        found = found[keys[at[found]] == asked["key"][found]]
        rows, of = np.unique(asked["row"][found], return_inverse=True)
        at = at[found]
        sums = _records(_SUMS, rows, *(np.bincount(of, v, len(rows)) for v in (base[at] > 0, base[at], extra[at])))
        yield pa.RecordBatch.from_pydict({"part": [part], "chunk": [chunk], "data": [sums.tobytes()]})


_SCORED = "doc_id long, n_tokens long, known long, base double, extra double"


def _add_up(batches):
    """Adds what was looked up to the texts of each chunk, which come first."""
    texts = None
    for part, _, data in _opened(batches):
        if part < 0:
            if texts:
                yield pa.RecordBatch.from_pydict(texts)
            batch = pa.ipc.open_stream(data).read_next_batch()
            texts = {name: column.to_numpy().copy() if name in _SUMS.names else column for name, column in zip(batch.schema.names, batch.columns)}
        else:
            sums = np.frombuffer(data, _SUMS)
            for name in _SUMS.names[1:]:
                texts[name][sums["row"]] += sums[name]
    if texts:
        yield pa.RecordBatch.from_pydict(texts)


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Log10 probability of every text (``doc_id``, ``text``) under the tree.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens met in
    training), ``base_score`` (with word frequencies alone) and ``score``, one row per
    input row. A null text is its end alone. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    often = F.col("n") > tree.params.held * tree.tokens
    with brief_shuffles(docs.sparkSession):
        top = tree.weights.where(often).groupBy("key").agg(F.sum("base").alias("base"), F.sum("extra").alias("extra")).toArrow()
    rest = tree.weights.where(~often)
    others = KeyFilter(rest)
    bits = max(4, (others.size // PART_KEYS).bit_length())
    base, extra = (np.append(top[c].to_numpy(), 0) for c in ("base", "extra"))
    held = docs.sparkSession.sparkContext.broadcast((HashIndex(top["key"].to_numpy().view(np.uint64)), [base > 0, base, extra], others))
    longest = len(tree.levels) + 1

    def scores(batch):
        """Texts with what the held runs add, and the other runs to look up, slice by slice."""
        index, values, others = held.value
        for first, keys, bounds in _tokens(batch.column(1)):
            rows = len(bounds) - 1
            owner = np.repeat(np.arange(rows), np.diff(bounds))
            sums, asked = [np.zeros(rows) for _ in values], []
            for length in range(1, longest + 1):
                if length > 1:
                    keys = run_keys(keys[:-1], keys[1:])
                starts = run_starts(bounds, length)
                own, of = keys[starts], owner[starts]
                at = index.find(own)
                for total, value in zip(sums, values):
                    total += np.bincount(of, value[at], rows)
                away = np.flatnonzero(at < 0)
                away = away[others.may_hold(own[away])]
                asked.append(_records(_ASKED, own[away], of[away]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, rows), pa.array(np.diff(bounds)), pa.array(sums[0].astype(np.int64)),
                pa.array(sums[1]), pa.array(sums[2])], names), np.concatenate(asked)

    def parcels(texts, asked, chunk):
        table = pa.Table.from_batches(texts).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        yield pa.RecordBatch.from_pydict({"part": [-1 - chunk], "chunk": [chunk], "data": [sink.getvalue().to_pybytes()]})
        yield _parcels(np.concatenate(asked), bits, chunk)

    def scan(batches):
        chunk, texts, asked, rows, count = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in batches:
            for scored, runs in scores(batch):
                runs["row"] += rows
                texts.append(scored)
                asked.append(runs)
                rows, count = rows + scored.num_rows, count + len(runs)
                if rows + count >= GATHERED:
                    yield from parcels(texts, asked, chunk)
                    chunk, texts, asked, rows, count = chunk + 1, [], [], 0, 0
        if texts:
            yield from parcels(texts, asked, chunk)

    names = [c.split()[0] for c in _SCORED.split(", ")]
    runs = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _PARCEL)
    found = (runs.unionAll(_weight_parcels(rest, bits)).repartition("part").sortWithinPartitions("part", "chunk").mapInArrow(_look_up, _PARCEL)
             .repartition("chunk").sortWithinPartitions("chunk", "part").mapInArrow(_add_up, _SCORED))
    base = F.col("base") - F.col("n_tokens") * F.log10(F.lit(tree.root_total))
    return found.select("doc_id", "n_tokens", F.col("known").alias("n_known"), base.alias("base_score"), (base + F.col("extra")).alias("score"))
