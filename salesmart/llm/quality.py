"""Text quality from raw bytes: a small convolutional network, written in numpy.

Filters over five bytes slide over the whole text.  Their responses are
max-pooled in overlapping chunks, averaged over the chunks and combined into one
probability.  Repeated or monotonous text excites few filters, symbols and
shouting excite their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.sampling import bounded_sample
from salesmart.llm.words import text_slices

WIDTH = 5
FILTERS = 16
BLOCK = 64
#: A chunk is eight blocks of bytes; the next one starts four blocks later.
CHUNK_BLOCKS, CHUNK_STEP = 8, 4
#: Passes over the sample, or more for a small one until so many steps are made.
EPOCHS, LEAST_STEPS = 8, 300
BATCH = 64


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put ``WIDTH - 1`` zero bytes after each text, so that no filter sees two texts."""
    gaps = np.arange(len(offsets)) * (WIDTH - 1)
    out = np.zeros(len(data) + gaps[-1], np.uint8)
    out[np.arange(len(data)) + np.repeat(gaps[:-1], np.diff(offsets))] = data
    return out, offsets + gaps


def _responses(net: ByteNetwork, data: np.ndarray) -> np.ndarray:
    n = len(data) - WIDTH + 1
    out = net.filters[0][data[:n]]
    for j in range(1, WIDTH):
        out += net.filters[j][data[j : n + j]]
    return out


def _chunks(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last block (exclusive) of each chunk, counted over all texts, and chunks per text."""
    blocks = -(-lengths // BLOCK)
    chunks = np.maximum(1, -(-(blocks - CHUNK_BLOCKS) // CHUNK_STEP) + 1)
    base = np.cumsum(blocks) - blocks
    turn = np.arange(chunks.sum()) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    first = np.repeat(base, chunks) + turn * CHUNK_STEP
    return first, np.minimum(first + CHUNK_BLOCKS, np.repeat(base + blocks, chunks)), chunks


def text_scores(net: ByteNetwork, column: pa.Array) -> np.ndarray:
    """Probability of good quality for each text; an empty text scores as one without any response."""
    scores = np.full(len(column), _sigmoid(np.array([net.offset]))[0])
    for row, data, offsets in text_slices(column):
        lengths = np.diff(offsets)
        kept = np.flatnonzero(lengths)
        if not len(kept):
            continue
        padded, starts = _padded(data, offsets)
        response = _responses(net, padded)
        blocks = -(-lengths[kept] // BLOCK)
        turn = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begins = np.repeat(starts[:-1][kept], blocks) + turn * BLOCK
        # The last block of a text takes in the places behind it, which only see its last bytes and zeros.
        pooled = np.maximum.reduceat(response, begins, axis=0)
        first, last, chunks = _chunks(lengths[kept])
        edges = np.stack([first, last], axis=1).reshape(-1)
        pooled = np.concatenate([pooled, pooled[-1:]])
        pooled = np.maximum(np.maximum.reduceat(pooled, edges, axis=0)[::2] + net.bias, 0)
        means = np.add.reduceat(pooled, np.cumsum(chunks) - chunks, axis=0) / chunks[:, None]
        scores[row + kept] = _sigmoid(means @ net.weights + net.offset)
    return scores


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(sample: list[tuple[str, int]], seed: int = 5) -> ByteNetwork:
    """Fit filters and combination together by gradient descent (Adam) on the log loss."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32), 0.0,
    )
    if not sample:
        return net
    span = CHUNK_BLOCKS * BLOCK
    texts, labels = [], np.array([label for _, label in sample], np.float32)
    for text, _ in sample:
        data = np.frombuffer(text.encode(), np.uint8)
        rows = -(-len(data) // span)
        full = np.zeros(rows * span + WIDTH - 1, np.uint8)
        full[: len(data)] = data
        texts.append(np.lib.stride_tricks.sliding_window_view(full, span + WIDTH - 1)[::span])
    state = [np.zeros_like(x) for x in (net.filters, net.bias, net.weights, np.zeros(1, np.float32)) for _ in "mv"]
    step = 0
    for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // len(texts))):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            counts = np.array([len(texts[r]) for r in rows])
            data = np.concatenate([texts[r] for r in rows])
            response = net.filters[0][data[:, :span]]
            for j in range(1, WIDTH):
                response += net.filters[j][data[:, j : span + j]]
            best = response.argmax(axis=1)
            pooled = np.take_along_axis(response, best[:, None], axis=1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            firsts = np.cumsum(counts) - counts
            means = np.add.reduceat(active, firsts, axis=0) / counts[:, None]
            error = (_sigmoid(means @ net.weights + net.offset) - labels[rows]) / len(rows)
            back = np.repeat(error / counts, counts)[:, None] * net.weights * (pooled > 0)
            grad = np.zeros_like(net.filters)
            column = np.broadcast_to(np.arange(FILTERS), best.shape)
            for j in range(WIDTH):
                np.add.at(grad[j], (np.take_along_axis(data, best + j, axis=1), column), back)
            step += 1
            moves = _adam([grad, back.sum(0), means.T @ error, error.sum(keepdims=True)], state, step)
            net.filters -= moves[0]
            net.bias -= moves[1]
            net.weights -= moves[2]
            net.offset -= float(moves[3][0])
    return net


def _adam(grads: list[np.ndarray], state: list[np.ndarray], step: int, rate: float = 0.01) -> list[np.ndarray]:
    moves = []
    for k, grad in enumerate(grads):
        mean, square = state[2 * k], state[2 * k + 1]
        mean += 0.1 * (grad - mean)
        square += 0.001 * (grad * grad - square)
        moves.append(rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
    return moves


def _scored(network: ByteNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(text_scores(network, batch.column(2)))], names=["id", "held_out", "score"]
            )

    return run


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality", sample_rows: int = 3000, sample_longest: int = 50_000, threshold: float = 0.7,
) -> DataFrame:
    """Score every whole text; return id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    The network learns from at most ``sample_rows`` different labelled texts of at most
    ``sample_longest`` characters, for which ``held_out`` (an expression over the id) is false.
    Labels that repeat an id all count.  Null and empty texts get
    the score of no evidence.  Without any labelled text, scores carry no meaning.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label"))
    known = known.where("label IS NOT NULL AND _id IS NOT NULL").orderBy(F.xxhash64("_id"), "label").limit(sample_rows * 2)
    labelled = texts.where("NOT held_out").join(F.broadcast(known), F.col("id") == F.col("_id"))
    network = fit_network(bounded_sample(labelled.select("text", "label"), sample_rows, sample_longest))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, held_out boolean, score double"
    scored = texts.mapInArrow(_scored(network), schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")).withColumnRenamed("id", id_column)
