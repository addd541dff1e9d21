"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes from both sides and gives every position a probability
for each language; a document's probabilities are the mean over its letters.  It is
trained here by backpropagation through time on a bounded sample of labelled texts
and then small enough to travel with every task.  Texts are read whole, in windows that
run side by side through NumPy and overlap by a few bytes of context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.textbatches import bound_arrow_batches, extended_schema, text_slices, with_columns
from tidepool.sources.tables import read_table

UNITS = 8
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 200  # per language: training uses so many texts, and so much of each
STEPS, BATCH, LEARNING_RATE = 250, 256, 0.02
WINDOW, CONTEXT = 240, 8
WINDOW_BYTES = 1 << 20
_LETTER = np.zeros(256, np.float32)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


@dataclass
class Reader:
    """One direction of the network: input weights by byte, and recurrent weights.

    A single gate both resets the old state and mixes in the new one (a minimal gated
    unit).  Rows hold the gate, then the candidate, ``UNITS`` each.
    """

    inputs: np.ndarray
    recurrent: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> Reader:
        return cls(rng.normal(0, 0.3, (2 * UNITS, 256)).astype(np.float32),
                   rng.normal(0, 0.3, (2 * UNITS, UNITS)).astype(np.float32))

    def states(self, steps: np.ndarray) -> Iterator[np.ndarray]:
        """The hidden state after each row of ``steps`` (bytes of all windows at one position); reuses its memory."""
        n = steps.shape[1]
        inputs, carried = np.empty((2, 2 * UNITS, n), np.float32)
        state = np.zeros((UNITS, n), np.float32)
        gate, candidate = inputs[:UNITS], inputs[UNITS:]
        for row in steps:
            np.take(self.inputs, row, axis=1, out=inputs, mode="clip")
            np.matmul(self.recurrent, state, out=carried)
            gate += carried[:UNITS]
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            carried[UNITS:] *= gate
            candidate += carried[UNITS:]
            np.tanh(candidate, out=candidate)
            candidate -= state
            candidate *= gate
            state += candidate
            yield state

    def trace(self, steps: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """As ``states``, but keeps what ``gradients`` needs."""
        state, kept = np.zeros((UNITS, steps.shape[1]), np.float32), []
        for row in steps:
            carried, inputs = self.recurrent @ state, self.inputs[:, row]
            gate = 0.5 * np.tanh(inputs[:UNITS] + carried[:UNITS]) + 0.5
            candidate = np.tanh(inputs[UNITS:] + gate * carried[UNITS:])
            before, state = state, state + gate * (candidate - state)
            kept.append((state, before, gate, candidate, carried[UNITS:]))
        return kept

    def gradients(self, steps: np.ndarray, kept: list, from_output: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: gradients of the input and the recurrent weights."""
        of_inputs, of_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        later = np.zeros_like(kept[0][0])
        for row, (_, before, gate, candidate, carried), out in zip(steps[::-1], kept[::-1], from_output[::-1]):
            now = later + out
            inner = now * gate * (1 - candidate ** 2)
            of_gate = (now * (candidate - before) + inner * carried) * 2 * gate * (1 - gate)
            np.add.at(of_inputs.T, row, np.concatenate([of_gate, inner]).T)
            raw = np.concatenate([of_gate, inner * gate])
            of_recurrent += raw @ before.T
            later = now * (1 - gate) + self.recurrent.T @ raw
        return of_inputs, of_recurrent


@dataclass
class LanguageModel:
    """Two readers and the output weights, with the languages they tell apart."""

    languages: list[str]
    forward: Reader
    backward: Reader
    output: np.ndarray  # languages x (both states and a constant)

    @classmethod
    def train(cls, samples: list[tuple[str, str]], seed: int = 3) -> LanguageModel:
        """Fit to (text, language) pairs, every position labelled with its text's language."""
        rng = np.random.default_rng(seed)
        languages = sorted({language for _, language in samples})
        model = cls(languages, Reader.random(rng), Reader.random(rng),
                    rng.normal(0, 0.3, (len(languages), 2 * UNITS + 1)).astype(np.float32))
        labels = np.array([languages.index(language) for _, language in samples])
        length = 64
        data = [np.frombuffer(text.encode(), np.uint8) for text, _ in samples]
        weights = [model.forward.inputs, model.forward.recurrent, model.backward.inputs, model.backward.recurrent,
                   model.output]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, STEPS + 1):
            chosen = rng.integers(0, len(samples), BATCH)
            steps = np.zeros((length, BATCH), np.uint8)
            for column, k in enumerate(chosen):
                start = rng.integers(0, max(1, len(data[k]) - length + 1))
                part = data[k][start:start + length]
                steps[:len(part), column] = part
            for k, gradient in enumerate(model._gradients(steps, labels[chosen])):
                gradient = np.clip(gradient, -1, 1)
                first[k] += 0.1 * (gradient - first[k])
                second[k] += 0.01 * (gradient ** 2 - second[k])
                rate = LEARNING_RATE * min(1, 2 * (1 - step / (STEPS + 1)))
                weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
        return model

    def _gradients(self, steps: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        ahead, back = self.forward.trace(steps), self.backward.trace(steps[::-1])
        of_output, to_ahead, to_back = np.zeros_like(self.output), [], []
        for k, row in enumerate(steps):
            states = np.concatenate([ahead[k][0], back[len(steps) - 1 - k][0], np.ones((1, len(row)), np.float32)])
            error = _softmax(self.output @ states)
            error[labels, np.arange(len(row))] -= 1
            error *= _LETTER[row] / steps.size
            of_output += error @ states.T
            down = self.output.T @ error
            to_ahead.append(down[:UNITS])
            to_back.append(down[UNITS:2 * UNITS])
        return [*self.forward.gradients(steps, ahead, to_ahead),
                *self.backward.gradients(steps[::-1], back, to_back[::-1]), of_output]

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each language over the letters of each text; zeros for a text without any."""
        counts = -(-np.diff(offsets) // WINDOW)
        text = np.repeat(np.arange(len(counts)), counts)
        first = offsets[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
        padded = np.concatenate([np.zeros(CONTEXT, np.uint8), data, np.zeros(WINDOW + CONTEXT, np.uint8)])
        steps = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 2 * CONTEXT)[first].T)
        place = np.arange(-CONTEXT, WINDOW + CONTEXT)[:, None]
        steps[:CONTEXT, first == offsets[text]] = 0  # context never comes from another text
        near_end = np.flatnonzero(first + WINDOW + CONTEXT > offsets[text + 1])
        steps[:, near_end] *= first[near_end] + place < offsets[text[near_end] + 1]
        own = slice(CONTEXT, CONTEXT + WINDOW)
        ahead = np.empty((len(steps), len(self.languages), len(text)), np.float32)
        for k, state in enumerate(self.forward.states(steps)):
            np.matmul(self.output[:, :UNITS], state, out=ahead[k])
        summed = np.zeros((len(self.languages), len(text)), np.float32)
        for k, state in enumerate(self.backward.states(steps[::-1])):
            place = len(steps) - 1 - k
            if own.start <= place < own.stop:
                scores = ahead[place]
                scores += self.output[:, UNITS:2 * UNITS] @ state
                scores += self.output[:, -1:]
                probability = _softmax(scores)
                probability *= _LETTER[steps[place]]
                summed += probability
        total = np.zeros((len(counts), len(self.languages)))
        np.add.at(total, text, summed.T)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    scores /= scores.sum(0)
    return scores


def labelled_sample(labelled: DataFrame, text: str = "text", language: str = "lang") -> list[tuple[str, str]]:
    """Parts of at most about ``SAMPLE_TEXTS`` texts of each language, spread over the table by hash."""
    known = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect() if r[0] is not None}
    if not sizes:
        return []
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, SAMPLE_TEXTS / n))), F.col(language))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(text)), F.lit(1_000_000)) / 1_000_000
    start = F.expr(f"1 + pmod(xxhash64(`{text}`), greatest(1, length(`{text}`) - {SAMPLE_CHARS}))").cast("int")
    rows = known.where(draw < share).select(F.substring(text, start, F.lit(SAMPLE_CHARS)), language)
    return sorted(tuple(r) for r in rows.limit(2 * SAMPLE_TEXTS * len(sizes)).collect())


def identify_languages(texts: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Replace a text column by ``lang_pred`` and ``score``, the probability of that language.

    Null texts and texts without a letter are ``und`` with score 0, and so is every
    text if there is no model.  Other columns stay.
    """
    spark = texts.sparkSession
    bound_arrow_batches(spark)
    sent = spark.sparkContext.broadcast(model)
    schema = extended_schema(texts, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())],
                             (text,))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, text, WINDOW_BYTES):
            lettered = batch.column(batch.schema.get_field_index("_letter")).to_numpy(zero_copy_only=False)
            names, scores = np.full(len(lettered), "und", object), np.zeros(len(lettered))
            if sent.value and len(data):
                found = (sent.value.probabilities(data, offsets) if len(lettered) > 1
                         else _of_long(sent.value, data))
                best = found.argmax(1)
                names = np.where(lettered, np.array(sent.value.languages, object)[best], "und")
                scores = np.where(lettered, found.max(1), 0.0)
            yield with_columns(batch, schema, {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    return texts.withColumn("_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))).mapInArrow(identify, schema)


def _of_long(model: LanguageModel, data: np.ndarray) -> np.ndarray:
    """Probabilities of one text of any length, part by part, weighted by their letters."""
    parts = [data[at:at + WINDOW_BYTES] for at in range(0, len(data), WINDOW_BYTES)]
    found = [model.probabilities(p, np.array([0, len(p)])) * _LETTER[p].sum() for p in parts]
    total = np.sum(found, axis=0)
    return total / max(total.sum(), 1e-9)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    documents = read_table(spark, tables_dir, "documents")
    samples = labelled_sample(documents.where(~held_out).select("text", "lang"))
    model = LanguageModel.train(samples) if samples else None
    return identify_languages(documents.select("doc_id", held_out, "text"), model)
