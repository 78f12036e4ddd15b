"""Scoring documents with a language model learned from the same corpus.

Token counts cover all training documents. The frequent tokens are the vocabulary of a log-bilinear neural
model; it predicts all others as one, inside which smoothed counts tell them apart. So every token of every
text has a normalised probability.

Every task trains the model on its own part of the corpus, and the parameters are averaged. Frequent
tokens, whose number is bounded by the share of the corpus that makes a token frequent, are sent to all
executors with their counts and vectors. Only the rare ones are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.neural_lm import LogBilinear, grams, log_probability
from larder.llm.text import slices, utf8
from larder.sources.store import materialize
from larder.sources.tables import read_table

_LOG_10 = float(np.log(10))


class _Hashes(dict):
    """64-bit hashes of tokens, computed once per token and worker. The end of a text is the empty token."""

    def __missing__(self, token: bytes) -> int:
        value = self[token] = int.from_bytes(xxhash.xxh64_digest(token), "big", signed=True)
        return value

    def of(self, text: bytes) -> np.ndarray:
        tokens = text.lower().split()
        tokens.append(b"")
        if len(self) > 500_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


END = _Hashes()[b""]


def token_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``token`` (a hash) and ``count`` over all texts."""

    def count(batches):
        hashes = _Hashes()
        for batch in batches:
            texts = utf8(batch.column(0))
            for start, end in slices([len(t) for t in texts], 16_000_000):
                found, counts = np.unique(np.concatenate([hashes.of(t) for t in texts[start:end]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["token", "count"])

    return docs.select(text_col).mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Frequent tokens sorted by hash, with their counts and numbers: 1 for the most frequent, and so on.

    Number 0 stands for all other tokens. ``shares`` holds each number's share of the corpus.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, total: int):
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]
        falling = np.lexsort((self.tokens, -self.counts))
        self.numbers = np.empty(len(tokens), np.int64)
        self.numbers[falling] = np.arange(1, len(tokens) + 1)
        self.others = int(total - self.counts.sum())
        smoothed = np.concatenate(([self.others], self.counts[falling])) + 0.5
        self.shares = smoothed / smoothed.sum()
        self.start = int(self.look_up(np.array([END]))[1][0])

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not frequent) and number of each token."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
        place = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[place] == tokens
        return np.where(known, self.counts[place], 0), np.where(known, self.numbers[place], 0)


def _trained(docs: DataFrame, text_col: str, vocabulary, classes: int, passes: int) -> LogBilinear:
    """Train on every partition's texts and average the parameters.

    A token's vector weighs as much as the token occurs in the partition; the shared parameters weigh as
    much as the partition has tokens. Only vectors of tokens that occur there leave a task.
    """
    model = LogBilinear(vocabulary.value.shares, classes)
    values = [f"v{i}" for i in range(model.targets.shape[1])]

    def train(batches):
        words, hashes = vocabulary.value, _Hashes()
        model, times = LogBilinear(words.shares, classes), np.zeros(len(words.shares), np.int64)
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            texts = utf8(batch.column(0))
            for start, end in slices([len(t) for t in texts], 16_000_000):
                found = grams((words.look_up(hashes.of(t))[1] for t in texts[start:end]), words.start, classes)
                for _ in range(passes):
                    model.train(found, rng)
                times += np.bincount(found[:, 2], minlength=len(times))
        if times.any():
            rows = model.parameters()
            weights = np.concatenate((times, np.full(len(rows) - len(times), times.sum())))
            kept = np.flatnonzero(weights)
            weighted = rows[kept].astype(np.float64) * weights[kept, None]
            arrays = [pa.array(kept), pa.array(weights[kept]), *map(pa.array, np.ascontiguousarray(weighted.T))]
            yield from pa.Table.from_arrays(arrays, names=["row", "weight", *values]).to_batches(max_chunksize=65_536)

    schema = ", ".join(["row long", "weight long", *(f"{v} double" for v in values)])
    parts = docs.select(text_col).mapInArrow(train, schema)
    means = [(F.sum(v) / F.sum("weight")).cast("float").alias(v) for v in values]
    averaged = parts.groupBy("row").agg(*means).toArrow()
    if averaged.num_rows:
        model.load(averaged["row"].to_numpy(), np.stack([averaged[v].to_numpy() for v in values], axis=1))
    return model


def score_texts(
    docs: DataFrame,
    learn: Column,
    classes: int = 512,
    frequent: float = 1e-6,
    passes: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Log10 probability of every whole text, learning from the rows where ``learn`` holds.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case, and one end per text.
    Tokens that make up at least the share ``frequent`` of the corpus, a million at most, are the neural
    vocabulary. As context, the most frequent of them stand for themselves and all others are alike;
    ``classes`` is the number of contexts told apart.

    Returns one row per input row: ``id_col``; ``n_tokens``; ``n_known``, those seen in training;
    ``train_tokens``, the size of the training corpus; ``base_score``, the score by smoothed token counts
    alone; ``score``, that of the neural model. A null text counts as empty: it is the end alone. Repeated
    rows each get a row. With nothing to learn from, every token is as likely as any other.
    """
    known = docs.where(F.coalesce(learn, F.lit(False)))
    counts = materialize(token_counts(known, text_col), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("count") >= frequent * total).toArrow()
    words = Vocabulary(common["token"].to_numpy(), common["count"].to_numpy(), total)
    vocabulary = docs.sparkSession.sparkContext.broadcast(words)
    tables = docs.sparkSession.sparkContext.broadcast(_trained(known, text_col, vocabulary, classes, passes).tables())

    def score(batches):
        hashes, words = _Hashes(), vocabulary.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            columns = [[] for _ in range(8)]
            for text in utf8(batch.column(1)):
                tokens = hashes.of(text)
                count, number = words.look_up(tokens)
                neural = log_probability(tables.value, grams([number], words.start, classes)) / _LOG_10
                seen = np.log10(count[count > 0] + 0.5)
                rare, times = np.unique(tokens[number == 0], return_counts=True)
                values = row, len(tokens), len(seen), seen.sum(), neural, int(times.sum()), rare, times
                for column, value in zip(columns, values):
                    column.append(value)
                row += 1
            kinds = (pa.int64(),) * 3 + (pa.float64(),) * 2 + (pa.int64(),) + (pa.list_(pa.int64()),) * 2
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["id", *_PARTS])

    id_type = docs.schema[id_col].dataType.simpleString()
    kinds = ["long"] * 3 + ["double"] * 2 + ["long"] + ["array<long>"] * 2
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(["id", *_PARTS], [id_type, *kinds]))
    parts = materialize(docs.select(id_col, text_col).mapInArrow(score, schema), "scored-texts")

    pairs = parts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("pair"))
    pairs = pairs.select("row", F.col("pair.rare").alias("token"), F.col("pair.times").alias("times"))
    seen = pairs.join(counts.where(F.col("count") < frequent * total), "token", "left")
    rare = seen.groupBy("row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_sum"),
    )
    # Denominators of the smoothed counts: of the whole corpus, and of the tokens outside the neural vocabulary.
    base = float(np.log10(total + 0.5 * (distinct + 1)))
    inside = float(np.log10(words.others + 0.5 * (distinct - len(words.tokens) + 1)))
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    return parts.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_sum") + rare_sum - F.col("n_tokens") * base).alias("base_score"),
        (F.col("neural_sum") + rare_sum - F.col("n_other") * inside).alias("score"),
    )


_PARTS = ("row", "n_tokens", "n_known", "common_sum", "neural_sum", "n_other", "rare", "times")


def held_out_texts(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by a hash of their ids, from which the model doesn't learn."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 1


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by token counts and by the neural model."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out_texts())
    held_out = F.coalesce(held_out_texts(), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
