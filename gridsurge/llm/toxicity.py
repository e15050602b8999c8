"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds one weight per term. A factorization machine also gives each term
a small vector, and the products of these vectors weigh every pair of terms in a text,
such as an insult next to the mention of a group, without a weight per pair.

Terms are the distinct words of a text and their beginnings, so that unseen forms of a
known stem count too. Training keeps the terms that tell the classes apart most; a text
with none of them gets the base score, however long it is. Fitting uses a bounded sample
of labelled texts; scoring reads every text in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsurge.llm.words import ALPHANUMERIC, mix, word_slices


@dataclass(frozen=True)
class ToxicityParams:
    """At most about ``sample`` distinct labelled texts are used for training, half of each
    class if there are enough; each weighs as much as all its copies. Terms are hashed to ``bits`` bits; word beginnings have
    ``stems`` bytes. ``terms`` terms get weights and vectors of ``factors`` values.
    A score of ``reject`` or more means toxic.
    """

    sample: int = 20_000
    bits: int = 22
    stems: tuple[int, ...] = (4, 5, 6)
    terms: int = 4_096
    least_texts: int = 3
    factors: int = 4
    passes: int = 60
    reject: float = 0.7


def text_terms(texts: pa.Array, params: ToxicityParams):
    """Distinct hashed terms per text, as (first row, terms, owner rows, rows) per slice."""
    shift = np.uint64(64 - params.bits)
    for part in word_slices(texts, ALPHANUMERIC):
        rows = part.row_of_word()
        terms, owners = [part.hashes], [rows]
        for length in params.stems:
            stems = part.prefix_hashes(length)
            terms.append(stems[stems != 0])
            owners.append(rows[stems != 0])
        both = np.unique(np.concatenate(owners).astype(np.uint64) << np.uint64(params.bits)
                         | np.concatenate([mix(t) >> shift for t in terms]))
        yield (part.first, (both & np.uint64((1 << params.bits) - 1)).astype(np.int64),
               (both >> np.uint64(params.bits)).astype(np.int64), part.rows)


@dataclass
class ToxicityModel:
    """Weights and factor vectors of the chosen terms; ``position`` finds a term's row, -1 if none."""

    params: ToxicityParams
    position: np.ndarray
    base: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic. Null and empty texts get the base score."""
        out = np.zeros(len(texts))
        for first, terms, owners, rows in text_terms(texts, self.params):
            at = self.position[terms]
            known = at >= 0
            out[first:first + rows] = _probability(_logits(self, at[known], owners[known], rows)[0])
        return out


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _logits(model: ToxicityModel, terms: np.ndarray, owners: np.ndarray, rows: int):
    """Model output per row, and the summed factor vectors it is made of."""
    logits = model.base + np.bincount(owners, model.weights[terms], rows)
    sums = np.empty((rows, model.vectors.shape[1]))
    for f in range(sums.shape[1]):
        own = model.vectors[terms, f]
        sums[:, f] = np.bincount(owners, own, rows)
        logits += 0.5 * (sums[:, f] ** 2 - np.bincount(owners, own * own, rows))
    return logits, sums


def fit_toxicity(texts: DataFrame, params: ToxicityParams = ToxicityParams(), labels: DataFrame | None = None) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0 or 1; others are ignored).

    Both are columns of ``texts``, or ``labels`` has ``toxic`` and is matched by ``doc_id``.
    The sample is chosen by a hash of the text, so it is the same for the same rows in
    any order, and only sampled texts are moved. With one class only, every score is that
    class's smoothed share.
    """
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    marked = hashed if labels is None else hashed.select("doc_id", "hash").join(labels.select("doc_id", "toxic"), "doc_id")
    rows = marked.select("hash", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    counted = rows.groupBy("toxic", "hash").agg(F.count("*").alias("n")).groupBy("toxic").agg(
        F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    found, distinct = ({r["toxic"]: r[c] for r in counted} for c in ("n", "distinct"))
    room = params.sample
    shares = {}
    for label in sorted(distinct, key=distinct.get):  # the rarer class first; the other takes what is left
        shares[label] = min(distinct[label], room // 2 if len(shares) + 1 < len(distinct) else room)
        room -= shares[label]
    chosen = F.lit(False)
    for label, take in shares.items():
        chosen |= (F.col("toxic") == label) & (F.pmod("hash", F.lit(1 << 30)) < int((1 << 30) * take / distinct[label]) + 1)
    picked = rows.where(chosen).groupBy("toxic", "hash").agg(F.count("*").alias("n"))  # about params.sample rows
    sample = (hashed.select("text", "hash").join(F.broadcast(picked), "hash")
              .groupBy("toxic", "hash").agg(F.first("text").alias("text"), F.first("n").alias("n")))
    return _train(_sampled_terms(sample.select("text", "toxic", "n"), params), found, params)


def _sampled_terms(rows: DataFrame, params: ToxicityParams) -> pa.Table:
    """Hashed terms, label and copies (``n``) of each sampled text; texts themselves stay on the executors."""

    def scan(batches):
        for batch in batches:
            for first, terms, owners, count in text_terms(batch.column(0), params):
                ends = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, terms.astype(np.int32)), batch.column(1).slice(first, count),
                     batch.column(2).slice(first, count)], ["terms", "toxic", "n"])

    return rows.mapInArrow(scan, "terms array<int>, toxic int, n long").toArrow()


def _train(sample: pa.Table, found: dict[int, int], params: ToxicityParams) -> ToxicityModel:
    toxic, copies = sample["toxic"].to_numpy().astype(bool), sample["n"].to_numpy()
    position = np.full(1 << params.bits, -1, np.int32)
    share = (found.get(1, 0) + 1) / (sum(found.values()) + 2)
    model = ToxicityModel(params, position, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, params.factors)))
    if not toxic.any() or toxic.all():
        return model

    seen, bad = np.zeros((2, 1 << params.bits), np.int64)
    for terms, owners in _batches(sample):
        np.add.at(seen, terms, copies[owners])
        np.add.at(bad, terms[toxic[owners]], copies[owners[toxic[owners]]])
    total, rate = copies.sum(), copies[toxic].sum() / copies.sum()
    chosen = _telling_terms(seen, bad, total, rate, params)
    position[chosen] = np.arange(len(chosen))
    known = [(at[at >= 0], owners[at >= 0]) for terms, owners in _batches(sample) for at in [position[terms]]]
    terms, owners = (np.concatenate(part) for part in zip(*known))
    model.weights = np.zeros(len(chosen))
    model.vectors = np.random.default_rng(7).normal(0, 0.01, (len(chosen), params.factors))

    # Each class weighs what it weighs among all labelled rows, not in the sample.
    weight = np.where(toxic, share / rate, (1 - share) / (1 - rate)) * copies / total
    step, squares = 0.3, [np.full(len(chosen), 1e-6), np.full(model.vectors.shape, 1e-6), 1e-6]
    for _ in range(params.passes):
        logits, sums = _logits(model, terms, owners, len(toxic))
        error = weight * (_probability(logits) - toxic)
        own = error[owners]
        slopes = np.bincount(terms, own, len(chosen)) + 1e-6 * model.weights
        squares[0] += slopes ** 2
        for f in range(params.factors):
            vector = model.vectors[:, f]
            pull = np.bincount(terms, own * (sums[owners, f] - vector[terms]), len(chosen)) + 1e-5 * vector
            squares[1][:, f] += pull ** 2
            model.vectors[:, f] = vector - 0.1 * step * pull / np.sqrt(squares[1][:, f])
        model.weights -= step * slopes / np.sqrt(squares[0])
        squares[2] += error.sum() ** 2
        model.base -= step * error.sum() / np.sqrt(squares[2])
    return model


def _batches(sample: pa.Table):
    """Terms and the text each is in, batch by batch: all at once would not fit beside the table."""
    first = 0
    for lists in sample["terms"].chunks:
        yield lists.flatten().to_numpy(), np.repeat(np.arange(first, first + len(lists)), lists.value_lengths().to_numpy())
        first += len(lists)


def _telling_terms(seen: np.ndarray, bad: np.ndarray, total: int, share: float, params: ToxicityParams) -> np.ndarray:
    """The terms whose presence says most about the class, by their log-likelihood ratio.

    ``seen`` and ``bad`` count the texts and the toxic texts that hold each term, out of
    ``total`` texts with the toxic ``share``.
    """
    common = np.flatnonzero(seen >= params.least_texts)
    seen, bad = seen[common].astype(float), bad[common].astype(float)

    def gain(hits, size, rate):
        rate = np.clip(rate, 1e-9, 1 - 1e-9)
        return hits * np.log(rate) + (size - hits) * np.log(1 - rate)

    rest, rest_bad = total - seen, total * share - bad
    ratio = (gain(bad, seen, bad / seen) + gain(rest_bad, rest, rest_bad / np.maximum(rest, 1))
             - gain(total * share, total, share))
    best = np.argsort(-ratio, kind="stable")[:params.terms]
    return common[best[ratio[best] > 6]]


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All rows and columns, with the toxicity of ``text`` (0 to 1) in ``column``, which is replaced if it exists."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)
    names, text = docs.columns, docs.columns.index("text")

    def scan(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(held.value.scores(batch.column(text)))], [*names, column])

    return docs.mapInArrow(scan, docs.select("*", F.lit(0.0).alias(column)).schema)


def is_toxic(score: Column, params: ToxicityParams = ToxicityParams()) -> Column:
    return score >= params.reject


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model does not reject, with all their columns."""
    score = "_toxicity"
    while score in docs.columns:
        score += "_"
    return with_toxicity(docs, model, score).where(~is_toxic(F.col(score), model.params)).drop(score)
