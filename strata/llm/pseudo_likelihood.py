"""Language-model scores by masked pseudo-likelihood.

A small network predicts each word from the words on both sides of it. The sum of the
log-probabilities of all words scores a text: prose like the corpus scores high, noise
low. The network predicts a word's class, a hash; the word's share of its class, counted
over the whole corpus, does the rest. No vocabulary is gathered in one place.

The network learns from every word. In each round all tasks train on masked words of
their own documents, and the weighted mean of their networks starts the next round. Over
the rounds each word is masked once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import text as tx
from strata.llm.frames import partitions, read_documents
from strata.llm.jaccard_join import _pack, _packed_schema, _unpack

CLASSES = 256
SIDE = 2
EMBEDDING = 16
HIDDEN = 32
ROUNDS = 2
BATCH = 1024
LEARNING_RATE = 0.05
#: Words scored at once; their odds fit into a processor's cache.
SCORED = 512
#: Exponents beyond this are cut, so that sums of odds stay finite.
LARGEST_EXPONENT = 60.0
#: Parts into which the parameters are cut to be averaged.
PARTS = 8
#: Columns of the packed word counts: word, text, and how often the text has the word.
COUNTED = {"words": np.uint64, "texts": np.int64, "times": np.uint32}
#: Columns of the packed sums: text, sum over its words, and their number.
SUMMED = {"texts": np.int64, "sums": np.float64, "times": np.int64}

SHAPES = ((CLASSES + 1, EMBEDDING), (2 * SIDE * EMBEDDING, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))


def word_hashes(texts: tx.TextSlice) -> tuple[tx.Words, np.ndarray]:
    lowered = texts.lowered()
    words = lowered.words(tx.SPACED_WORD)
    return words, tx.Rolling(lowered.byte_values()).runs(words.start, words.end)


def word_classes(texts: tx.TextSlice) -> tuple[tx.Words, np.ndarray, np.ndarray]:
    """Words, the class sequence with blanks (class ``CLASSES``) around each text, and each word's place in it."""
    words, hashes = word_hashes(texts)
    place = np.arange(len(hashes)) + SIDE * (words.rows() + 1)
    classes = np.full(len(hashes) + SIDE * (len(texts) + 1), CLASSES, np.int32)
    classes[place] = hashes % np.uint64(CLASSES)
    return words, classes, place


class WindowNetwork:
    """Embeddings of the words on both sides, one hidden layer, and a softmax over classes."""

    def __init__(self, parameters: np.ndarray):
        sizes = np.cumsum([int(np.prod(shape)) for shape in SHAPES])
        self.parameters = parameters.astype(np.float32)
        parts = np.split(self.parameters, sizes[:-1])
        self.embedding, self.inner, self.inner_bias, self.outer, self.outer_bias = (
            part.reshape(shape) for part, shape in zip(parts, SHAPES, strict=True)
        )

    @classmethod
    def fresh(cls, seed: int = 0) -> WindowNetwork:
        random = np.random.default_rng(seed)
        return cls(np.concatenate([random.normal(0, 0.1 * (len(s) > 1), s).ravel() for s in SHAPES]))

    def _forward(self, classes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        around = np.stack([classes[place + d] for d in range(-SIDE, SIDE + 1) if d], axis=1)
        inputs = self.embedding[around].reshape(len(place), -1)
        hidden = np.tanh(inputs @ self.inner + self.inner_bias)
        odds = hidden @ self.outer
        odds += self.outer_bias
        if (np.abs(self.outer).sum(0) + np.abs(self.outer_bias)).max() > LARGEST_EXPONENT:
            np.clip(odds, -LARGEST_EXPONENT, LARGEST_EXPONENT, out=odds)
        np.exp(odds, out=odds)
        return around, inputs, hidden, odds

    def log_probability(self, classes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log-probability of each word at ``place``, given the words around it."""
        result = np.empty(len(place))
        for at in range(0, len(place), SCORED):
            some = place[at : at + SCORED]
            odds = self._forward(classes, some)[3]
            own = odds[np.arange(len(some)), classes[some]]
            result[at : at + SCORED] = np.log(own / (odds @ np.ones(CLASSES, np.float32)))
        return result

    def learn(self, classes: np.ndarray, place: np.ndarray) -> None:
        """One pass of gradient steps over the words at ``place``."""
        for at in range(0, len(place), BATCH):
            some = place[at : at + BATCH]
            around, inputs, hidden, odds = self._forward(classes, some)
            slope = odds / odds.sum(1, keepdims=True)
            slope[np.arange(len(some)), classes[some]] -= 1
            slope *= LEARNING_RATE / np.sqrt(len(some))
            back = (slope @ self.outer.T) * (1 - hidden**2)
            to_inputs = (back @ self.inner.T).reshape(-1, EMBEDDING)
            self.outer -= hidden.T @ slope
            self.outer_bias -= slope.sum(0)
            self.inner -= inputs.T @ back
            self.inner_bias -= back.sum(0)
            order = np.argsort(around, axis=None, kind="stable")
            found, at_found = np.unique(around.ravel()[order], return_index=True)
            self.embedding[found] -= np.add.reduceat(to_inputs[order], at_found)


def masked(place: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """The places to learn from in a round; over all rounds, each place once."""
    return place[turn::rounds]


def _train_round(docs: DataFrame, start: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """The mean of the networks that all tasks reach from ``start``, weighted by their words."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, weight = WindowNetwork(start.copy()), 0
        for batch in batches:
            for _, _, texts in tx.slices(batch.column("text")):
                _, classes, place = word_classes(texts)
                targets = masked(place, turn, rounds)
                network.learn(classes, np.random.default_rng(turn).permutation(targets))
                weight += len(targets)
        if weight:
            parts = [(weight * p.astype(np.float64)).tobytes() for p in np.array_split(network.parameters, PARTS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PARTS), pa.int32()), pa.array([weight] * PARTS, pa.int64()), pa.array(parts, pa.binary())],
                names=["part", "weight", "total"],
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held = sums.setdefault(row["part"], [0, 0.0])
                held[0] += row["weight"]
                held[1] = held[1] + np.frombuffer(row["total"])
        for part, (weight, total) in sums.items():
            yield pa.RecordBatch.from_pylist([{"part": part, "weight": weight, "total": total.tobytes()}], batch.schema)

    schema = "part int, weight long, total binary"
    learned = docs.select("text").mapInArrow(learn, schema).repartition(PARTS, "part").mapInArrow(add, schema)
    parts = sorted(learned.collect())  # one network, whatever the number of documents
    return np.concatenate([np.frombuffer(r.total) / r.weight for r in parts]) if parts else start


def train(docs: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Parameters of a network trained on all texts of ``docs``; without any words, an untrained one."""
    parameters = WindowNetwork.fresh().parameters
    for turn in range(rounds):
        parameters = _train_round(docs, parameters, turn, rounds)
    return parameters


def class_counts(docs: DataFrame) -> np.ndarray:
    """Number of words of each class in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for _, _, texts in tx.slices(batch.column("text")):
                total += np.bincount((word_hashes(texts)[1] % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total)], names=["class", "n"])

    found = docs.select("text").mapInArrow(run, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(CLASSES, np.int64)
    for row in found:  # one for each class
        total[row["class"]] = row.n
    return total


def mean_log_counts(docs: DataFrame) -> DataFrame:
    """(text_id, mean_log_count): how frequent the words of each text are in all texts, as a mean of logarithms.

    Words go out packed by bucket, so that each word's count comes together in one task.
    """
    buckets = partitions(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in tx.slices(batch.column("text")):
                words, hashes = word_hashes(texts)
                if not len(hashes):
                    continue
                keys, times = np.unique(tx.row_keys(words.rows(), tx.mix(hashes)), return_counts=True)
                word = keys & np.uint64((1 << tx.KEY_BITS) - 1)
                ids = batch.column("text_id").slice(first, end - first).to_numpy()
                text = ids[(keys >> np.uint64(tx.KEY_BITS)).astype(np.int64)]
                yield _pack(word % np.uint64(buckets), {"words": word, "texts": text, "times": times.astype(np.uint32)})

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, texts, times = _unpack(batches, COUNTED)
        if not len(words):
            return
        _, which = np.unique(words, return_inverse=True)
        logs = times * np.log(np.bincount(which, times))[which]
        found, which = np.unique(texts, return_inverse=True)
        sums, times = np.bincount(which, logs), np.bincount(which, times).astype(np.int64)
        yield _pack(found % buckets, {"texts": found, "sums": sums, "times": times})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, sums, times = _unpack(batches, SUMMED)
        found, which = np.unique(texts, return_inverse=True)
        means = np.bincount(which, sums) / np.bincount(which, times)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(means)], names=["text_id", "mean_log_count"])

    counted = docs.select(F.xxhash64("text").alias("text_id"), "text").mapInArrow(count, _packed_schema(COUNTED))
    summed = counted.repartition(buckets, "bucket").mapInArrow(weigh, _packed_schema(SUMMED))
    return summed.repartition(buckets, "bucket").mapInArrow(add, "text_id long, mean_log_count double")


def score(docs: DataFrame, parameters: np.ndarray) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) of every whole text.

    A word's probability is that of its class, times its share of the class in ``docs``.
    Without words (null or empty text) the sum is 0 and the mean null. Equal texts
    score alike; other columns are ignored.
    """

    log_class = np.log(np.maximum(class_counts(docs), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(parameters)
        for batch in batches:
            for first, end, texts in tx.slices(batch.column("text")):
                words, classes, place = word_classes(texts)
                logs = network.log_probability(classes, place) - log_class[classes[place]]
                total = np.concatenate([[0.0], np.cumsum(logs)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        batch.column("text_id").slice(first, end - first),
                        pa.array(words.counts(), pa.int64()),
                        pa.array(total[words.bounds[1:]] - total[words.bounds[:-1]]),
                    ],
                    names=["doc_id", "text_id", "n_words", "log_likelihood"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        run, f"doc_id {kind}, text_id long, n_words long, log_likelihood double"
    )
    within = F.coalesce(F.col("n_words") * F.col("mean_log_count"), F.lit(0.0))
    return (
        scored.join(mean_log_counts(docs), "text_id", "left")
        .select("doc_id", "n_words", (F.col("log_likelihood") + within).alias("log_likelihood"))
        .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a network trained on all of them."""
    docs = read_documents(spark, data_dir)
    return score(docs, train(docs))
