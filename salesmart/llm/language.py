"""Language of texts whose words may switch language: a linear-chain conditional random field.

Each word is scored per language by learned weights of its affixes, its byte
n-grams and itself (the lexicon), all hashed into one table.  Learned
transitions say how likely the language changes between words.  The
forward-backward algorithm gives each word its probability of each language;
a text has the language with the highest mean.

These probabilities add up to 1 for any words, so they don't tell whether a text
is in a learned language at all.  Its letters do: most groups of three letters in
a known language occur in the texts learned from, whatever languages a text mixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.sampling import bounded_sample
from salesmart.llm.words import BYTES_AT_ONCE, LOWER, mix, text_slices, word_hashes, word_starts

TABLE_BITS = 16
AFFIXES = (1, 2, 3)
NGRAM = 3
#: Words are collected until forward-backward has so many to work on at a time.
WORDS_AT_ONCE = 1_000_000
SEGMENT = 24
EPOCHS = 6
BATCH = 100

UNKNOWN = "und"


@dataclass
class LanguageField:
    languages: list[str]
    weights: np.ndarray  # (2 ** TABLE_BITS, languages)
    transitions: np.ndarray  # log potentials, from row to column
    triples: np.ndarray  # one bit per three bytes: whether they occur in the texts learned from


def _place(codes: np.ndarray) -> np.ndarray:
    return (mix(codes) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def _letter_triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where three bytes of letters begin within one text, and these bytes as one number."""
    lower = LOWER[data].astype(np.int32)
    letter = ((lower >= 97) & (lower <= 122)) | (lower >= 128)
    whole = letter[:-2] & letter[1:-1] & letter[2:]
    for back in (1, 2):
        over = offsets[1:] - back
        whole[over[(over >= 0) & (over < len(whole))]] = False
    places = np.flatnonzero(whole)
    return places, lower[places] | lower[places + 1] << 8 | lower[places + 2] << 16


def text_fit(field: LanguageField, column: pa.Array) -> np.ndarray:
    """Share of each text's letter triples that occur in the texts learned from; 1 without any."""
    fit = np.ones(len(column))
    for row, data, offsets in text_slices(column):
        places, codes = _letter_triples(data, offsets)
        seen = np.append(0, np.cumsum(field.triples[codes >> 3] >> (codes & 7) & 1, dtype=np.int64))
        bounds = np.searchsorted(places, offsets)
        counts = np.diff(bounds)
        some = np.flatnonzero(counts)
        fit[row + some] = np.diff(seen[bounds])[some] / counts[some]
    return fit


def word_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the features of each word: a matrix of lexicon and affixes, and the n-gram that begins at each byte.

    Bytes after a word count as zeros, so n-grams at its end mark the end.
    """
    lower = LOWER[data]
    lower[data <= 32] = 0
    spans = np.diff(starts, append=len(data))
    lengths = np.add.reduceat(lower > 0, starts, dtype=np.int64) if len(starts) else spans
    padded = np.pad(lower, 8)
    columns = [_place(word_hashes(data, starts))]
    for n in AFFIXES:
        prefix = suffix = np.full(len(starts), n, np.uint64)
        ends = starts + lengths
        for j in range(n):
            prefix = (prefix << np.uint64(8)) | np.where(j < lengths, padded[starts + 8 + j], 0)
            suffix = (suffix << np.uint64(8)) | np.where(j < lengths, padded[ends + 7 - j], 0)
        columns += [_place(prefix), _place(suffix + np.uint64(1 << 40))]
    grams = np.empty(len(data), np.int32)
    for at in range(0, len(data), BYTES_AT_ONCE):
        part = grams[at : at + BYTES_AT_ONCE]
        codes = np.full(len(part), 1 << 41, np.uint64)
        for j in range(NGRAM):
            codes += padded[8 + at + j : 8 + at + j + len(part)].astype(np.uint64) << np.uint64(8 * j)
        part[:] = _place(codes)
    return np.stack(columns, axis=1), grams


def _emissions(field: LanguageField, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    words, grams = word_features(data, starts)
    scores = np.add.reduceat(field.weights[grams], starts, axis=0)
    for k in range(words.shape[1]):
        scores += field.weights[words[:, k]]
    return scores


def posteriors(emissions: np.ndarray, transitions: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, for many texts side by side.

    ``firsts`` and ``counts`` say where each text's words lie in ``emissions``.
    Also returns the expected number of transitions between languages.
    """
    local = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    order = np.argsort(-counts, kind="stable")
    firsts, counts = firsts[order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")
    forward = np.empty_like(local)
    for step, n in enumerate(active):
        at = firsts[:n] + step
        state = local[at] if step == 0 else (state[:n] @ move) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    expected = np.zeros_like(move)
    after = np.ones((len(counts), local.shape[1]), local.dtype)
    for step in range(len(active) - 1, 0, -1):
        n = active[step]
        at = firsts[:n] + step
        ahead = local[at] * after[:n]
        before = forward[at - 1]
        back = ahead @ move.T
        scale = (before * back).sum(axis=1, keepdims=True)
        expected += (before / scale).T @ ahead * move
        after[:n] = back / back.sum(axis=1, keepdims=True)
        forward[at - 1] = before * after[:n]  # its forward value is not needed again
    return forward / forward.sum(axis=1, keepdims=True), expected


def text_languages(field: LanguageField, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text and its mean probability; -1 and 0 without words."""
    best, score = np.full(len(column), -1), np.zeros(len(column))
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def settle() -> None:
        counts = np.concatenate([c for _, _, c in held])
        firsts = np.cumsum(counts) - counts
        chances, _ = posteriors(np.concatenate([e for _, e, _ in held]), field.transitions, firsts, counts)
        means = np.add.reduceat(chances, firsts, axis=0) / counts[:, None]
        rows = np.concatenate([r for r, _, _ in held])
        best[rows], score[rows] = means.argmax(axis=1), means.max(axis=1)
        held.clear()

    for row, data, offsets in text_slices(column):
        starts, bounds = word_starts(data, offsets)
        if len(starts):
            counts = np.diff(bounds)
            kept = np.flatnonzero(counts)
            held.append((row + kept, _emissions(field, data, starts), counts[kept]))
            if sum(len(e) for _, e, _ in held) >= WORDS_AT_ONCE:
                settle()
    if held:
        settle()
    return best, score


def _features_of(texts: pa.Array, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the ``used`` ones among the words of all texts: lexicon and affixes, the n-grams one after another, and how many each word has."""
    words, grams, spans, seen = [], [], [], 0
    for _, data, offsets in text_slices(texts):
        starts, _ = word_starts(data, offsets)
        keep = used[seen : seen + len(starts)]
        seen += len(starts)
        if keep.any():
            table, gram = word_features(data, starts)
            span = np.diff(starts, append=len(data))
            words.append(table[keep])
            grams.append(gram[starts[0] :][np.repeat(keep, span)])
            spans.append(span[keep])
    return np.concatenate(words), np.concatenate(grams), np.concatenate(spans)


def fit_field(sample: list[tuple[str, str]], segments: int = 20_000, seed: int = 3) -> LanguageField:
    """Fit weights and transitions by gradient steps (Adagrad) on word sequences of known language.

    Half of the sequences switch from one sample text to another midway, which
    teaches the transitions what a switch looks like.  At most ``segments`` runs of
    12 words are learned from, taken in turn from all texts, so long ones don't crowd out the others.
    """
    languages = sorted({label for _, label in sample})
    size = len(languages)
    field = LanguageField(languages, np.zeros((1 << TABLE_BITS, size), np.float32), np.eye(size, dtype=np.float32), np.zeros(1 << 21, np.uint8))
    texts = pa.array([text for text, _ in sample], pa.string())
    for _, data, offsets in text_slices(texts, BYTES_AT_ONCE):
        codes = np.unique(_letter_triples(data, offsets)[1])
        np.bitwise_or.at(field.triples, codes >> 3, (1 << (codes & 7)).astype(np.uint8))
    if size < 2:
        return field
    rng = np.random.default_rng(seed)
    truth = np.array([languages.index(label) for _, label in sample])
    # Features take far more memory than texts, so only the words that are learned from get them.
    counts = [(row, np.diff(word_starts(data, offsets)[1])) for row, data, offsets in text_slices(texts)]
    owner = np.concatenate([np.repeat(row + np.arange(len(count)), count) for row, count in counts])
    half = SEGMENT // 2
    # Starts of half segments that lie within one text.
    begins = np.arange(0, len(owner) - half, half)
    begins = begins[owner[begins] == owner[begins + half - 1]]
    if not len(begins):
        return field
    squares, squares_move = np.full_like(field.weights, 1e-3), np.full_like(field.transitions, 1e-3)
    begins = rng.permutation(begins)
    by_text = np.argsort(owner[begins], kind="stable")
    of_text = owner[begins][by_text]
    turn = np.empty(len(begins), np.int64)
    turn[by_text] = np.arange(len(begins)) - np.searchsorted(of_text, of_text)
    begins = begins[np.argsort(turn, kind="stable")[:segments]]
    used = np.zeros(len(owner) + half, bool)
    used[begins[:, None] + np.arange(2 * half)] = True
    words, grams, spans = _features_of(texts, used[: len(owner)])
    place, gram_starts = np.cumsum(used) - 1, np.cumsum(spans) - spans
    for _ in range(EPOCHS):
        first, second = rng.permutation(begins), rng.permutation(begins)
        stay = rng.random(len(begins)) < 0.5
        second = np.where(stay & (first + 2 * half <= len(owner)), np.minimum(first + half, len(owner) - half), second)
        for at in range(0, len(begins), BATCH):
            index = np.concatenate([first[at : at + BATCH, None] + np.arange(half), second[at : at + BATCH, None] + np.arange(half)], axis=1)
            flat = index.reshape(-1)
            label = truth[owner[flat]]
            flat = place[flat]
            lengths = spans[flat]
            firsts = np.cumsum(lengths) - lengths
            gram = grams[np.repeat(gram_starts[flat] - firsts, lengths) + np.arange(lengths.sum())]
            scores = np.add.reduceat(field.weights[gram], firsts, axis=0) + field.weights[words[flat]].sum(axis=1)
            rows = len(index)
            counts = np.full(rows, 2 * half)
            chances, expected = posteriors(scores, field.transitions, np.arange(rows) * 2 * half, counts)
            error = chances.copy()
            error[np.arange(len(flat)), label] -= 1
            grad = np.zeros_like(field.weights)
            np.add.at(grad, gram, np.repeat(error, lengths, axis=0))
            np.add.at(grad, words[flat].T, error)
            seen = np.zeros_like(expected)
            pairs = label.reshape(rows, -1)
            np.add.at(seen, (pairs[:, :-1].reshape(-1), pairs[:, 1:].reshape(-1)), 1)
            for value, slope, square, rate in ((field.weights, grad / rows, squares, 0.1), (field.transitions, (expected - seen) / rows, squares_move, 0.1)):
                square += slope * slope
                value -= rate * slope / np.sqrt(square)
    return field


def _predicted(field: LanguageField):
    names = np.array([*field.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = text_languages(field, batch.column(1)) if field.languages else (np.full(len(batch), -1), np.zeros(len(batch)))
            unknown = (best < 0) | ~batch.column(2).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(unknown, -1, best)], pa.string()), pa.array(np.where(unknown, 0.0, score)), pa.array(text_fit(field, batch.column(1)))],
                names=["doc", "lang_pred", "score", "fit"],
            )

    return run


def label_languages(
    docs: DataFrame,
    held_out: Column,
    keep: list[str],
    text_column: str = "text",
    label_column: str = "lang",
    sample_rows: int = 2000,
    sample_longest: int = 50_000,
    sample_segments: int = 20_000,
) -> DataFrame:
    """Predict the language of every whole text.

    Returns the columns named in ``keep``, ``held_out``, ``lang_pred`` (a value
    of the label column, or ``und`` for a text that is null or has no letter),
    ``score``, the mean probability of that language over the words (0 for
    ``und``), and ``fit``, the share of the text's groups of three letters that
    occur in the texts learned from (1 for a text without such groups).

    The field learns from at most ``sample_rows`` different texts of at most
    ``sample_longest`` characters with a label, for which ``held_out`` is false,
    and from at most ``sample_segments`` runs of 12 words in them.  Without any, every text is ``und``.
    """
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    sample = bounded_sample(docs.where(~held).select(F.col(text_column).alias("text"), F.col(label_column).alias("label")), sample_rows, sample_longest)
    rows = docs.select(
        F.struct(*[F.col(name) for name in keep], held).alias("doc"), F.col(text_column).alias("text"),
        F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("letters"),
    )
    schema = StructType([rows.schema["doc"]]).add("lang_pred", "string").add("score", "double").add("fit", "double")
    return rows.mapInArrow(_predicted(fit_field(sample, sample_segments)), schema).select("doc.*", "lang_pred", "score", "fit")
