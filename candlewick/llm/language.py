"""Language of whole texts by a small bidirectional gated recurrent network over bytes, in numpy.

One network reads a text's bytes forwards, another backwards.  At every position their two states together give a
probability for each language, and a document's probability is the mean over all its positions.  The network is
trained on the driver by backpropagation through time, on a bounded sample of labelled texts, and then labels every
byte of every document in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from candlewick.llm.words import text_chunks

# Labelled texts per language that training may read, on average, and the bytes taken from each.
SAMPLE_PER_LANGUAGE, SAMPLE_BYTES = 1000, 400

# Size of each direction's state.
STATE = 8

# Long texts are read in stretches of this many bytes; each also reads some bytes of context on both sides.
STRETCH, CONTEXT = 512, 16

UNDETERMINED = "und"

_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32


class ByteNetwork:
    """Weights have a leading axis of 2: the forward and the backward direction.

    ``inputs`` holds, for each byte, its share in the update gate, the reset gate and the new state.
    """

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.languages = languages
        self.inputs = draw(2, 256, 3 * STATE, scale=0.3)
        self.recurrent = draw(2, STATE, 3 * STATE, scale=STATE**-0.5)
        self.output = draw(2, STATE, len(languages), scale=0.1)
        self.bias = np.zeros(len(languages), np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def step(self, state: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """One time step of both directions; codes has byte values, those of the second direction raised by 256."""
        given = self.inputs.reshape(512, -1)[codes]
        kept = state @ self.recurrent
        gates = 0.5 + 0.5 * np.tanh(0.5 * (given[..., : 2 * STATE] + kept[..., : 2 * STATE]))
        update, reset = gates[..., :STATE], gates[..., STATE:]
        new = np.tanh(given[..., 2 * STATE :] + reset * kept[..., 2 * STATE :])
        return new + update * (state - new), gates, new, kept[..., 2 * STATE :]

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """From states of both directions at the same positions."""
        logits = states[0] @ self.output[0] + states[1] @ self.output[1] + self.bias
        logits -= logits.max(axis=-1, keepdims=True)
        odds = np.exp(logits, out=logits)
        return odds / odds.sum(axis=-1, keepdims=True)

    def gradients(self, codes: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy over all positions; codes is (time, text)."""
        steps, n = codes.shape
        both = np.stack([codes, codes[::-1] + 256], axis=1)
        states = np.zeros((steps + 1, 2, n, STATE), np.float32)
        kept = []
        for t in range(steps):
            states[t + 1], *rest = self.step(states[t], both[t])
            kept.append(rest)
        aligned = np.stack([states[1:, 0], states[:0:-1, 1]])
        error = self.probabilities(aligned)
        error[:, np.arange(n), label] -= 1
        error /= steps * n
        flat = error.reshape(-1, error.shape[-1])
        output = np.stack([a.reshape(-1, STATE).T @ flat for a in aligned])
        back = np.stack([error @ w.T for w in self.output])
        back = np.stack([back[0], back[1, ::-1]], axis=1)
        recurrent, into = np.zeros_like(self.recurrent), np.zeros((steps, 2, n, 3 * STATE), np.float32)
        carried = np.zeros((2, n, STATE), np.float32)
        for t in reversed(range(steps)):
            gates, new, hidden = kept[t]
            update, reset = gates[..., :STATE], gates[..., STATE:]
            total = back[t] + carried
            to_new = total * (1 - update) * (1 - new * new)
            to_gates = np.concatenate([total * (states[t] - new), to_new * hidden], axis=-1) * gates * (1 - gates)
            into[t] = np.concatenate([to_gates, to_new], axis=-1)
            through = np.concatenate([to_gates, to_new * reset], axis=-1)
            recurrent += states[t].transpose(0, 2, 1) @ through
            carried = total * update + through @ self.recurrent.transpose(0, 2, 1)
        order = np.argsort(both.ravel(), kind="stable")
        present, first = np.unique(both.ravel()[order], return_index=True)
        inputs = np.zeros((512, 3 * STATE), np.float32)
        inputs[present] = np.add.reduceat(into.reshape(-1, 3 * STATE)[order], first)
        return [inputs.reshape(2, 256, -1), recurrent, output, flat.sum(axis=0)]

    def train(self, texts: list[bytes], labels: list[str], updates: int = 250, length: int = 48, size: int = 192) -> None:
        """Adam over random stretches of the texts, all languages alike often."""
        random = np.random.default_rng(11)
        number = {language: i for i, language in enumerate(self.languages)}
        own = [[t for t, label in zip(texts, labels) if number[label] == i] for i in range(len(self.languages))]
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for update in range(1, updates + 1):
            label = random.integers(len(own), size=size)
            codes = np.zeros((length, size), np.int64)
            for i, language in enumerate(label):
                text = own[language][random.integers(len(own[language]))]
                text = text * (length // len(text) + 1) if len(text) < length else text
                start = random.integers(len(text) - length + 1)
                codes[:, i] = _LOWER[np.frombuffer(text, np.uint8, length, start)]
            rate = 0.02 * min(1.0, 2.0 * (1 - update / (updates + 1)))
            for weight, gradient, m, v in zip(self.weights, self.gradients(codes, label), first, second):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient * gradient - v)
                weight -= rate * (m / (1 - 0.9**update)) / (np.sqrt(v / (1 - 0.99**update)) + 1e-8)

    def run(self, codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """States after each step, without keeping what training needs; both are (time, 2, text).

        The same arithmetic as ``step`` in whole contiguous arrays: with tanh(x / 2) = 2 * gate - 1, gates need no
        shift, and halves are put into the weights beforehand.
        """
        steps, _, n = codes.shape
        halves = np.repeat(np.float32([0.5, 0.5, 1.0]), STATE)
        given = [np.ascontiguousarray(x) for x in np.split(self.inputs.reshape(512, -1) * halves, 3, axis=1)]
        kept = [np.ascontiguousarray(x) for x in np.split(self.recurrent * np.float32(0.5), 3, axis=2)]
        update, reset, new, old = (np.empty((2, n, STATE), np.float32) for _ in range(4))
        states = np.empty((steps, 2, n, STATE), np.float32)
        state = np.zeros((2, n, STATE), np.float32)
        for t in range(steps):
            for gate, table, weights in ((update, given[0], kept[0]), (reset, given[1], kept[1])):
                np.take(table, codes[t], axis=0, out=gate, mode="clip")
                gate += np.matmul(state, weights, out=old)
                np.tanh(gate, out=gate)
            np.matmul(state, kept[2], out=old)
            reset *= old
            reset += old
            np.take(given[2], codes[t], axis=0, out=new, mode="clip")
            new += reset
            np.tanh(new, out=new)
            np.subtract(state, new, out=old)
            update *= old
            update += state
            update += new
            update *= inside[t]
            state = np.multiply(update, np.float32(0.5), out=states[t])
        return states

    def label_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities of each of several consecutive texts; a text without bytes gets zeros."""
        lengths = np.diff(offsets)
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        result = np.zeros((len(lengths), len(self.languages)))
        if not len(text):
            return result
        start = offsets[text] + number * STRETCH
        steps = min(STRETCH, int(lengths.max())) + 2 * CONTEXT
        at = start - CONTEXT + np.arange(steps)[:, None]
        inside = (at >= offsets[text]) & (at < offsets[text + 1])
        codes = np.where(inside, _LOWER[data[np.clip(at, 0, len(data) - 1)]], 0)
        both = np.stack([codes, codes[::-1] + 256], axis=1)
        open_ = np.stack([inside, inside[::-1]], axis=1)[..., None].astype(np.float32)
        states = self.run(both, open_)  # outside the text a state stays as at its start
        core = slice(CONTEXT, steps - CONTEXT)
        each = self.probabilities(np.stack([states[core, 0], states[::-1][core, 1]]))
        sums = np.einsum("tnl,tn->nl", each, inside[core].astype(np.float32))
        np.add.at(result, text, sums)
        return result / np.maximum(lengths, 1)[:, None]


def _label(batches: Iterator[pa.RecordBatch], network: ByteNetwork | None, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, readable = batch.num_rows, batch["_readable"].to_numpy(zero_copy_only=False)
        language, score = np.full(n, UNDETERMINED, dtype=object), np.zeros(n)
        if network:
            for row, data, offsets in text_chunks(batch[text_col]):
                pooled = network.label_texts(data, offsets)
                best = pooled.argmax(axis=1)
                language[row : row + len(best)] = np.array(network.languages, dtype=object)[best]
                score[row : row + len(best)] = np.clip(pooled.max(axis=1), 0.0, 1.0)
        language[~readable], score[~readable] = UNDETERMINED, 0.0
        kept = batch.drop_columns(["_readable"])
        yield kept.append_column("lang_pred", pa.array(language, pa.string())).append_column("score", pa.array(score))


def train_network(documents: DataFrame, may_learn: Column, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """A network for the languages of the labelled texts; none without any.

    Reads about ``SAMPLE_PER_LANGUAGE`` different texts of each language and a stretch of ``SAMPLE_BYTES`` characters
    from each; a hash of the text picks the texts and the places.  However often a text is repeated, it counts once.
    """
    text = F.col(text_col).cast("string")
    labelled = documents.where(may_learn & F.col(lang_col).isNotNull() & text.rlike(r"\p{L}"))
    labelled = labelled.select(F.col(lang_col).alias("lang"), text.alias("text"), F.xxhash64(text).alias("hash"))
    counts = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.coalesce(*[F.when(F.col("lang") == x, F.lit(min(1.0, SAMPLE_PER_LANGUAGE / counts[x]))) for x in languages])
    start = F.pmod(F.shiftright("hash", 20), F.greatest(F.lit(1), F.length("text") - SAMPLE_BYTES)) + 1
    drawn = labelled.where(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20))
    drawn = drawn.groupBy("lang", "hash").agg(F.min(F.substring("text", start, F.lit(SAMPLE_BYTES))).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    rows = drawn.withColumn("place", place).where(F.col("place") <= 2 * SAMPLE_PER_LANGUAGE).orderBy("lang", "hash").collect()
    network = ByteNetwork(languages)
    own = {row["lang"] for row in rows}
    if own != set(languages):
        network = ByteNetwork(sorted(own))
    network.train([row["text"].encode() for row in rows], [row["lang"] for row in rows])
    return network


def identify_languages(documents: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, from their whole texts.

    ``score`` is the mean probability of that language over all bytes.  A text that is null or has no letter is
    ``und`` with score 0, as is every text without a network.  Input columns of these names give way.
    """
    rows = documents.drop("lang_pred", "score", "_readable")
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    rows = rows.withColumn("_readable", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(partial(_label, network=network, text_col=text_col), schema)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold by its id: the CRC-32 of the id as text, modulo ``folds``; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = train_network(documents, fold("doc_id", 3) != 1)
    found = identify_languages(documents.select(F.col("doc_id").cast("long"), "text"), network)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
