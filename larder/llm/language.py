"""Language identification with averaged subword embeddings and a linear softmax.

Words are cut into byte sequences of two to four bytes, which are hashed into a fixed number of buckets.
A text is the average of its buckets' embeddings, and a linear layer with a softmax turns that into
language probabilities. Embeddings and layer are trained together by stochastic gradient descent. A
temperature fitted on documents kept out of the training calibrates the probabilities.

A softmax is sure of itself on texts in none of its languages too. So a text is also rejected if its byte
sequences are unusual for its best language. How unusual is too much is learned from the documents kept out:
each is once taken as it is, and once as a text in an unknown language, with its own language left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.text import utf8
from larder.sources.tables import read_table

UNKNOWN = "und"

# A-Z to lower case, other ASCII characters than letters to blanks.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def subwords(text: bytes, buckets: int) -> np.ndarray:
    """Buckets of all 2- to 4-byte sequences of a text that lie within one word or touch its ends."""
    codes = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    inside = codes != 32
    found = []
    sequence, whole = codes[:-1], np.ones(len(codes) - 1, bool)
    for length in (2, 3, 4):
        sequence = sequence[: len(codes) - length + 1] * np.uint32(257) + codes[length - 1 :]
        if length > 2:
            whole = whole[: len(sequence)] & inside[length - 2 : -1]
        some = inside[: len(sequence)] | inside[length - 1 :]
        mixed = (sequence[whole & some] + np.uint32(length)) * np.uint32(2654435761)
        found.append(mixed >> np.uint32(32 - (buckets.bit_length() - 1)))
    return np.concatenate(found)


_ENOUGH = 50  # subwords from which on a text mostly speaks for itself


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # per bucket and language: embedding times linear layer
    bias: np.ndarray
    rarity: np.ndarray  # per bucket and language: minus the log of the bucket's share in that language
    temperature: float = 1.0
    reject_below: float = 0.0
    usual: np.ndarray | None = None  # mean rarity of each language's own texts
    most_unusual: float = np.inf

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """The likeliest language, its calibrated probability, and whether to reject it."""
        if not self.languages or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return UNKNOWN, 0.0, True
        found = self.found(text)
        logits = self.logits(found) / self.temperature
        weights = np.exp(logits - logits.max())
        best, score = int(weights.argmax()), float(weights.max() / weights.sum())
        rejected = score < self.reject_below or self.unusual(found)[best] > self.most_unusual
        return self.languages[best], score, bool(rejected)

    def found(self, text: bytes) -> np.ndarray:
        return np.bincount(subwords(text, len(self.scores)), minlength=len(self.scores)).astype(np.float32)

    def logits(self, found: np.ndarray) -> np.ndarray:
        return found @ self.scores / max(1, found.sum()) + self.bias

    def unusual(self, found: np.ndarray) -> np.ndarray:
        """How much rarer a text's subwords are than usual, for each language; short texts are drawn to 0."""
        if self.usual is None:
            return np.zeros(len(self.languages))
        return (found @ self.rarity - found.sum() * self.usual) / (found.sum() + _ENOUGH)


def train(
    examples: list[tuple[bytes, str]],
    buckets: int = 2**15,
    size: int = 16,
    epochs: int = 3,
    rate: float = 0.5,
    least_steps: int = 10_000,
) -> LanguageModel:
    """Fit embeddings and linear layer by stochastic gradient descent, then calibrate.

    Every fifth text is kept for the calibration. The others are learned line by line, so that the model
    also knows short texts. Small samples are read more than ``epochs`` times, until ``least_steps`` lines
    have been learned from. No text is rejected for a probability above the lowest among correctly predicted
    calibration texts, but at most a sixth of the way from a blind guess to certainty.
    """
    languages = sorted({language for _, language in examples})
    rng = np.random.default_rng(0)
    embeddings = rng.uniform(-1 / size, 1 / size, (buckets, size)).astype(np.float32)
    layer, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    learned = [x for i, x in enumerate(examples) if i % 5 or len(examples) < 20]
    lines = [
        (*np.unique(subwords(line, buckets), return_counts=True), languages.index(name))
        for text, name in learned
        for line in text.split(b"\n")
        if line.strip()
    ]
    epochs = max(epochs, -(-least_steps // max(1, len(lines))))
    steps, done = max(1, epochs * len(lines)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(lines)).tolist():
            used, counts, right = lines[i]
            done += 1
            if not len(used):
                continue
            shares = (counts / counts.sum()).astype(np.float32)
            average = shares @ embeddings[used]
            logits = average @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[right] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = layer @ error
            layer -= step * np.outer(average, error)
            bias -= np.float32(0.1) * step * error
            # An average spreads its gradient thinly over many buckets, so these take larger steps.
            embeddings[used] -= 10 * step * shares[:, None] * back
    held = np.full((buckets, len(languages)), 0.5, np.float32)
    for used, counts, language in lines:
        held[used, language] += counts
    model = LanguageModel(languages, embeddings @ layer, bias.astype(np.float64), -np.log(held / held.sum(axis=0)))
    return _calibrated(model, [x for i, x in enumerate(examples) if i % 5 == 0])


def _calibrated(model: LanguageModel, held: list[tuple[bytes, str]]) -> LanguageModel:
    held = [(model.found(text), model.languages.index(name)) for text, name in held if text.strip()]
    if not held:
        return model
    logits, right = np.array([model.logits(found) for found, _ in held]), np.array([own for _, own in held])

    def probabilities(temperature: float) -> np.ndarray:
        weights = np.exp((logits - logits.max(axis=1, keepdims=True)) / temperature)
        return weights / weights.sum(axis=1, keepdims=True)

    def loss(temperature: float) -> float:
        return -np.log(probabilities(temperature)[np.arange(len(right)), right] + 1e-12).mean()

    model.temperature = min((2.0 ** (i / 4) for i in range(-4, 17)), key=loss)
    best = probabilities(model.temperature)
    correct = best.argmax(axis=1) == right
    blind = 1 / len(model.languages)
    model.reject_below = min(blind + (1 - blind) / 6, float(best.max(axis=1)[correct].min(initial=1)))

    sizes = np.bincount(right, [found.sum() for found, _ in held], len(model.languages))
    rarity = np.bincount(right, [found @ model.rarity[:, own] for found, own in held], len(model.languages))
    overall = rarity.sum() / max(1, sizes.sum())
    model.usual = np.where(sizes > 0, rarity / np.maximum(sizes, 1), overall)
    unusual = np.array([model.unusual(found) for found, _ in held])
    own = unusual[np.arange(len(right)), right][correct]
    # With a single language, there is nothing to tell what an unknown one looks like.
    if len(model.languages) > 1:
        logits[np.arange(len(right)), right] = -np.inf
        foreign = unusual[np.arange(len(right)), logits.argmax(axis=1)]
        # Nine in ten texts of unknown languages go, unless known texts would go with them.
        model.most_unusual = max(float(own.max(initial=0)), float(np.quantile(foreign, 0.1)))
    return model


def training_sample(
    docs: DataFrame, per_language: int, most_languages: int, id_col: str, text_col: str, lang_col: str
) -> list[tuple[bytes, str]]:
    """Whole texts of up to ``per_language`` documents of each of the ``most_languages`` most frequent languages.

    Documents are chosen by a hash of their ids. Only about twice as many as are wanted reach the ranking,
    however many documents a language has.
    """
    named = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    ids = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("pick")
    )
    sizes = ids.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not sizes:
        return []
    limits = [(r["lang"], min(1.0, (2 * per_language + 50) / r["count"])) for r in sizes]
    limits = F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, share double"))
    few = ids.join(limits, "lang").where(F.pmod("pick", F.lit(2**31)) < F.col("share") * 2**31)
    order = Window.partitionBy("lang").orderBy("pick", "id")
    chosen = few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("id").distinct()
    texts = named.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    # One text per id, in case ids repeat.
    found = texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min(F.struct("text", "lang")).alias("row"))
    return [(r["row"]["text"].encode(), r["row"]["lang"]) for r in found.orderBy(F.xxhash64("id"), "id").collect()]


def identify_languages(
    docs: DataFrame,
    learn: Column,
    per_language: int = 400,
    most_languages: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Predict the language of every whole text, learning from the labelled rows where ``learn`` holds.

    The model is trained on a bounded sample: ``per_language`` documents of each of the ``most_languages`` most
    frequent languages.

    Returns every row with all its columns in the struct ``row``, and beside it ``lang_pred`` (a language
    of the labels), ``score`` (its calibrated probability) and ``rejected`` (whether that is too low to
    be trusted, or the text too unusual for the language). Texts that are null or hold no letter are ``und`` with score 0, and rejected; so is everything
    if there is nothing to learn from. Only the text decides: ids, labels and other columns play no part.
    """
    sample = training_sample(docs.where(F.coalesce(learn, F.lit(False))), per_language, most_languages, id_col, text_col, lang_col)
    model = docs.sparkSession.sparkContext.broadcast(train(sample))

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.value.predict(text) for text in utf8(texts)]
        kinds = pa.string(), pa.float64(), pa.bool_()
        arrays = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(arrays, names=["lang_pred", "score", "rejected"])

    rows = docs.select(F.struct("*").alias("row"), predict(text_col).alias("result"))
    return rows.select("row", "result.*")


def held_out_languages(id_col: str = "doc_id") -> Column:
    """A quarter of all documents, by a hash of their ids, from which no language is learned."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; those held out measure the accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, ~held_out_languages())
    held_out = F.coalesce(held_out_languages("row.doc_id"), F.lit(False))
    return found.select("row.doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
