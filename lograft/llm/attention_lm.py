"""Scores texts with a small causal self-attention model over subword ids.

One attention head reads the last subwords and mixes a few distributions over
the whole vocabulary, so a probability costs one lookup per distribution and
no sum over the vocabulary.  Long texts are scored in overlapping windows: half
of each window is context only, so every token is scored once.

The attention model predicts the first subword of each word from its context.
Words seen in training then have their share of all words that begin so, less a
discount; the discounted mass goes to the spelling that the attention model
gives the rest of the word, so new words have a probability too.  A second head
looks evenly at all earlier words of the text, however far back, and copies one.
As a baseline, words are also scored by their counts alone.

Texts are scored in blocks as numbers of their block's words, so that each task
needs the counts and subwords of those words only.  The subword ids of the texts
to learn from are stored with the blocks, so learning encodes nothing again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lograft.llm.common import id_remainder, read_documents, utf8
from lograft.llm.tokens import shared_encoder, tokenizer_file
from lograft.session import ship_package, work_dir

WINDOW, STEP = 16, 8
WIDTH, MIXTURES = 16, 16
# Taken from each word count for the attention model to spread (absolute discounting).
DISCOUNT = 0.75
# Tokens' worth of the overall shares of ids in each distribution.
LEAN = 300
# Share of the head that copies an earlier word of the text.
COPY = 0.15
# Bytes of text per block that is scored at a time.
BLOCK_BYTES = 16 << 20
# ``ids`` are the subword ids of a word, or of a text to learn from.
CODED_FIELDS = pa.schema([("block", pa.int64()), ("word", pa.string()), ("at", pa.int32()), ("n", pa.int64()),
                          ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("codes", pa.binary()), ("ids", pa.binary())])
# As stored, a row has one of these: packed ``words`` of one ``part`` of all words, all words of the block ``spelled``,
# packed ``texts`` as word numbers, or the ``ids`` of a text to learn from.
STORED_FIELDS = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("words", pa.binary()), ("spelled", pa.binary()),
                           ("texts", pa.binary()), ("ids", pa.binary())])
# Parts into which words are dealt to be counted over all blocks, each in the memory of a task.
WORD_PARTS = 512
# Pieces in which what the tasks have learned is added up.
SUM_PARTS = 16


def windows(ids: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (n, WINDOW) and the next ids (n, STEP) of their last positions; -1 pads the targets.

    ``ids`` starts with the end id, which opens every text, and is padded in
    front with ``pad``.
    """
    n = -(-(len(ids) - 1) // STEP)
    inputs = np.full(n * STEP + WINDOW - STEP, pad, np.int64)
    inputs[WINDOW - STEP:WINDOW - STEP + len(ids) - 1] = ids[:-1]
    targets = np.full(n * STEP, -1, np.int64)
    targets[:len(ids) - 1] = ids[1:]
    return np.lib.stride_tricks.sliding_window_view(inputs, WINDOW)[::STEP], targets.reshape(n, STEP)


def softmax(x: np.ndarray) -> np.ndarray:
    # The last axis is short: its largest values are found across rows, its sums as a product.
    rows = x.reshape(-1, x.shape[-1])
    e = np.exp(rows - rows.T.copy().max(0)[:, None])
    e *= 1 / (e @ np.ones((e.shape[1], 1), e.dtype))
    return e.reshape(x.shape)


def project(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` as one product of two matrices instead of one for each window."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], weights.shape[1])


def outer_sum(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The outer products of the last axes of ``x`` and ``y``, summed over all others."""
    return x.reshape(-1, x.shape[-1]).T @ y.reshape(-1, y.shape[-1])


def sums_by_number(numbers: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum the ``rows`` of each number below ``size``."""
    sums = np.zeros((size, rows.shape[-1]), rows.dtype)
    used, own = sums_of_used(numbers, rows, size)
    sums[used] = own
    return sums


def sums_of_used(numbers: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ``numbers``, all below ``size``, and the sum of the ``rows`` of each."""
    numbers = numbers.ravel().astype(np.min_scalar_type(size))  # short numbers are sorted digit by digit
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[:len(numbers)])
    return numbers[starts], np.add.reduceat(rows.reshape(-1, rows.shape[-1])[order], starts, axis=0)


@dataclass
class Scorer:
    """A trained model as tables with one row per id."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    distance: np.ndarray
    hidden: np.ndarray
    mixed: np.ndarray

    def log10_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log10 probability of each target, 0 for padding."""
        out = np.zeros(targets.shape)
        for i in range(0, len(inputs), 1024):
            ids, aims = inputs[i:i + 1024], targets[i:i + 1024]
            last = ids[:, WINDOW - STEP:]
            scores = self.query[last] @ self.key[ids].transpose(0, 2, 1)
            scores += self.distance
            scores += self.hidden[ids][:, None]
            shares = softmax(softmax(scores) @ self.value[ids] + self.own[last])
            p = np.einsum("nsc,nsc->ns", shares, self.mixed[aims])
            out[i:i + 1024] = np.where(aims >= 0, np.log10(p), 0)
        return out


@dataclass
class AttentionModel:
    """``mixed`` has the probability of each id (row) in each distribution; id V is padding."""

    weights: dict[str, np.ndarray]
    mixed: np.ndarray

    def forward(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        w, pad = self.weights, len(self.mixed)
        x = w["embed"][inputs]
        across, last = x.transpose(0, 2, 1).copy(), x[:, WINDOW - STEP:].copy()
        # Queries are put in terms of the embeddings, and values are taken of their mean: keys and values of
        # every position are never needed.
        match = w["query"] @ w["key"].T / np.float32(WIDTH ** 0.5)
        q = project(last, match)
        scores = q @ across
        place = np.arange(WINDOW - STEP, WINDOW)[:, None] - np.arange(WINDOW)
        scores += np.where(place < 0, np.float32(-1e9), w["distance"][np.maximum(place, 0)])
        scores -= np.float32(1e6) * (inputs == pad)[:, None]
        attention = softmax(scores)
        mean = attention @ x
        hidden = last + project(mean, w["value"])
        return {"x": x, "across": across, "last": last, "match": match, "q": q, "place": place, "attention": attention,
                "mean": mean, "hidden": hidden, "shares": softmax(project(hidden, w["mix"]) + w["bias"])}

    def scorer(self) -> Scorer:
        """For scoring only: each id's projections, multiplied out once."""
        w, pad = self.weights, len(self.mixed)
        place = np.arange(WINDOW - STEP, WINDOW)[:, None] - np.arange(WINDOW)
        hidden = np.zeros(pad + 1, np.float32)
        hidden[pad] = -1e6
        return Scorer(w["embed"] @ w["query"] / np.float32(WIDTH ** 0.5), w["embed"] @ w["key"],
                      w["embed"] @ w["value"] @ w["mix"], w["embed"] @ w["mix"] + w["bias"],
                      np.where(place < 0, np.float32(-1e9), w["distance"][np.maximum(place, 0)]), hidden, self.mixed)


class Fitting:
    """Fits a model's attention by Adam and counts which distribution explains each token."""

    def __init__(self, model: AttentionModel, seen: np.ndarray, rate: float = 0.01):
        self.model, self.seen, self.rate, self.steps = model, seen, rate, 0
        self.first, self.second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))

    def step(self, x_ids: np.ndarray, y: np.ndarray) -> None:
        """Learn from windows ``x_ids`` and the ids ``y`` that follow their last positions."""
        model, weights, first, second = self.model, self.model.weights, self.first, self.second
        self.steps += 1
        f = model.forward(x_ids)
        explained = f["shares"] * model.mixed[y]
        explained /= project(explained, np.ones((MIXTURES, 1), explained.dtype))
        real = y >= 0
        if real.any():
            aims, sums = sums_of_used(y[real], explained[real], len(self.seen))
            self.seen[aims] += sums
        d_mix = (f["shares"] - explained) * (real[..., None] / np.float32(len(y)))
        d_hidden = project(d_mix, weights["mix"].T)
        d_mean = project(d_hidden, weights["value"].T)
        a = f["attention"]
        d_a = d_mean @ f["across"]
        d_scores = a * (d_a - np.einsum("nst,nst->ns", a, d_a)[..., None])
        d_q = d_scores @ f["x"]
        d_x = a.transpose(0, 2, 1) @ d_mean
        d_x += d_scores.transpose(0, 2, 1) @ f["q"]
        d_x[:, WINDOW - STEP:] += d_hidden + project(d_q, f["match"].T)
        used, d_embed = sums_of_used(x_ids, d_x, len(self.seen) + 1)
        d_match = outer_sum(f["last"], d_q) / np.float32(WIDTH ** 0.5)
        slopes = {"embed": d_embed, "query": d_match @ weights["key"], "key": d_match.T @ weights["query"],
                  "value": outer_sum(f["mean"], d_hidden),
                  "distance": np.bincount(np.maximum(f["place"], 0).ravel(), d_scores.sum(0).ravel(), WINDOW),
                  "mix": outer_sum(f["hidden"], d_mix), "bias": d_mix.sum((0, 1))}
        rate = self.rate * (1 - 0.99 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        for k, slope in slopes.items():
            own = used if k == "embed" else slice(None)  # of the embeddings, only those in the batch move
            mean, square = first[k][own], second[k][own]
            first[k][own] = mean = mean + np.float32(0.1) * (slope - mean)
            second[k][own] = square = square + np.float32(0.01) * (slope ** 2 - square)
            weights[k][own] -= (np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-8))).astype(np.float32)


def overall_shares(corpus: np.ndarray) -> np.ndarray:
    """The share of each id in all training documents, none of them zero."""
    return ((corpus + 0.1) / (corpus + 0.1).sum()).astype(np.float32)


def train(texts: list[np.ndarray], corpus: np.ndarray, steps: int = 1200, batch: int = 256,
          seed: int = 42) -> AttentionModel:
    """Fit to ``texts`` (arrays of ids with the end id at both ends).

    ``corpus`` has the count of every id in all training documents; each
    distribution leans on it where the sample is thin.  The attention is
    trained by Adam; the distributions take the share of each token that they
    explain.
    """
    rng, size = np.random.default_rng(seed), len(corpus)
    overall = overall_shares(corpus)
    shape = {"embed": (size + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
             "distance": (WINDOW,), "mix": (WIDTH, MIXTURES), "bias": (MIXTURES,)}
    weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shape.items()}
    seen = overall[:, None] * rng.uniform(0.2, 1.8, (size, MIXTURES)).astype(np.float32) * 1000
    lean = overall[:, None] * np.float32(LEAN)
    model = AttentionModel(weights, (seen + lean) / (seen + lean).sum(0))
    pairs = [windows(t, size) for t in texts if len(t) > 1]
    if not pairs:
        return model
    inputs, targets = (np.concatenate(c) for c in zip(*pairs))
    fitting = Fitting(model, seen)
    for step in range(1, steps + 1):
        own = rng.integers(0, len(inputs), batch)
        fitting.step(inputs[own], targets[own])
        if step % 50 == 0:
            model.mixed = (seen + lean) / (seen + lean).sum(0)
            seen *= 0.9 if step < steps * 0.7 else 1
    return model


def fit_to_all(model: AttentionModel, texts: DataFrame, tokenizer_json: str, corpus: np.ndarray,
               rounds: int = 1, batch: int = 1024) -> AttentionModel:
    """Go on fitting ``model`` to every row of ``texts`` (text as UTF-8 bytes), ``rounds`` times."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for rows in batches:
            ids = [b"".join(encoder[w] for w in _words(t)) for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"ids": pa.array(ids, pa.binary())})

    return fit_to_ids(model, texts.select("text").mapInArrow(encode, "ids binary"), corpus, rounds, batch)


def fit_to_ids(model: AttentionModel, texts: DataFrame, corpus: np.ndarray, rounds: int = 1,
               batch: int = 1024) -> AttentionModel:
    """Go on fitting ``model`` to every row of ``texts`` (``ids``: packed subword ids), ``rounds`` times.

    Each task passes over its own texts, starting from the same model.  What the
    weights have moved is then averaged by the number of windows, and the tokens
    that each distribution explains are summed; tasks add up a piece of the model each.
    """
    size, end = len(corpus), np.array([len(corpus) - 1], "<u4").tobytes()
    lean = overall_shares(corpus)[:, None] * np.float32(LEAN)
    fields = "part int, n long, sums binary"
    for _ in range(rounds):
        sent = texts.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            start, rng, n = sent.value, np.random.default_rng(42), 0
            own = AttentionModel({k: v.copy() for k, v in start.weights.items()}, start.mixed)
            fitting = Fitting(own, np.zeros((size, MIXTURES)), rate=0.002)
            for rows in batches:
                for i in range(0, rows.num_rows, 200):
                    coded = (np.frombuffer(end + t + end, "<u4").astype(np.int64)
                             for t in rows.column("ids")[i:i + 200].to_pylist())
                    inputs, targets = (np.concatenate(c) for c in zip(*(windows(t, size) for t in coded)))
                    order = rng.permutation(len(inputs))
                    for j in range(0, len(order), batch):
                        fitting.step(inputs[order[j:j + batch]], targets[order[j:j + batch]])
                    n += len(inputs)
            if n:
                moved = [(own.weights[k] - start.weights[k]).ravel() * np.float32(n) for k in sorted(own.weights)]
                pieces = np.array_split(np.concatenate([*moved, fitting.seen.ravel().astype(np.float32)]), SUM_PARTS)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(SUM_PARTS), pa.int32()), "n": pa.array([n] * SUM_PARTS, pa.int64()),
                    "sums": pa.array([p.tobytes() for p in pieces], pa.binary())})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, sums = defaultdict(int), defaultdict(float)
            for rows in batches:
                for part, more, piece in zip(*(rows.column(c) for c in ("part", "n", "sums"))):
                    n[part.as_py()] += more.as_py()
                    sums[part.as_py()] += np.frombuffer(piece.as_buffer(), np.float32).astype(np.float64)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(list(n), pa.int32()), "n": pa.array(list(n.values()), pa.int64()),
                "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

        parts = sorted(texts.select("ids").mapInArrow(learn, fields).repartition(SUM_PARTS, "part")
                       .mapInArrow(add, fields).collect())
        if not parts:
            return model
        sums = np.concatenate([np.frombuffer(p.sums) for p in parts])
        at, weights = 0, {}
        for k in sorted(model.weights):
            old = model.weights[k]
            weights[k] = (old + sums[at:at + old.size].reshape(old.shape) / parts[0].n).astype(np.float32)
            at += old.size
        seen = sums[at:].reshape(size, MIXTURES) + lean
        model = AttentionModel(weights, (seen / seen.sum(0)).astype(np.float32))
    return model


@dataclass
class WordTable:
    """Words with their training counts and subword ids; the last entry is the end of a text."""

    counts: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, packed: list[bytes] | pa.Array) -> WordTable:
        packed = packed if isinstance(packed, pa.Array) else pa.array(packed, pa.binary())
        if not len(packed):
            return cls(counts, *np.zeros((3, 0), np.int64))
        _, offsets, data = packed.buffers()
        bounds = np.frombuffer(offsets, "<i4")[packed.offset:packed.offset + len(packed) + 1].astype(np.int64)
        ids = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]].view("<u4").astype(np.int64)
        return cls(counts, np.diff(bounds) // 4, (bounds[:-1] - bounds[0]) // 4, ids)

    def spell(self, words: np.ndarray) -> np.ndarray:
        """The subword ids of a sequence of words."""
        sizes = self.sizes[words]
        skip = np.repeat(self.starts[words] - (np.cumsum(sizes) - sizes), sizes)
        return self.ids[np.arange(len(skip)) + skip]


def size_shares(sizes: np.ndarray, by_size: np.ndarray) -> np.ndarray:
    """Share of words with so many subword ids (1 or more) among different training words; all sizes add up to 1."""
    seen = np.where(sizes < len(by_size), by_size[np.minimum(sizes, len(by_size) - 1)], 0)
    return (seen + 0.5 ** sizes) / (by_size[1:].sum() + 1)


def word_scores(texts: list[np.ndarray], table: WordTable, scorer: Scorer, begun: np.ndarray,
                kinds: np.ndarray, by_size: np.ndarray, total: int) -> np.ndarray:
    """Log10 probability of every word of ``texts``, each a sequence of entries of ``table`` closed by the end.

    ``begun`` and ``kinds`` count the training words, and the different ones,
    that begin with each id; ``by_size`` counts the different ones by their number of ids.
    A word's first id comes from the model.  The word is then one of the training words
    that begin so, or a new one: its size is drawn, and the model gives the other ids.
    """
    pad, end = len(begun), table.ids[-1:]
    spelled = [table.spell(t) for t in texts]
    inputs, targets = (np.concatenate(c) for c in zip(*(windows(np.concatenate([end, s]), pad) for s in spelled)))
    pieces = scorer.log10_probabilities(inputs, targets)[targets >= 0]
    words, ids = np.concatenate(texts), np.concatenate(spelled)
    counts, sizes = table.counts[words], table.sizes[words]
    upto, ends = np.concatenate(([0.0], np.cumsum(pieces))), np.cumsum(sizes)
    first = np.minimum(ends - sizes, len(ids) - 1)
    rest = upto[ends] - upto[first + 1]
    alike = np.maximum(begun[ids[first]], 1)
    spread = np.where(begun[ids[first]] > 0, DISCOUNT * kinds[ids[first]] / alike, 1)
    with np.errstate(divide="ignore"):
        known = np.logaddexp(np.log(np.maximum(counts - DISCOUNT, 0) / alike), np.log(spread * size_shares(np.maximum(sizes, 1), by_size)) + rest * np.log(10))
    # A word that the tokenizer drops whole has only its count.
    return np.where(sizes > 0, pieces[first] + known / np.log(10), np.log10((counts + 0.1) / (total + 1)))


def with_copies(texts: list[np.ndarray], scores: np.ndarray) -> np.ndarray:
    """Scores of all words of ``texts`` in which each word may also be a copy of an earlier one."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    text, words = np.repeat(np.arange(len(texts)), sizes), np.concatenate(texts)
    key = text * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    new = np.append(True, np.diff(key[order]) != 0)
    nth = np.arange(len(key))
    earlier = np.empty(len(key))
    earlier[order] = nth - np.maximum.accumulate(np.where(new, nth, 0))
    before = nth - starts[text]
    with np.errstate(divide="ignore"):
        copied = np.log10(COPY * earlier / np.maximum(before, 1))
    kept = np.log10(1 - COPY) + scores
    high = np.maximum(copied, kept)
    return np.where(before > 0, high + np.log10(10 ** (copied - high) + 10 ** (kept - high)), scores)


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into slices of about a megabyte of text."""
    piece = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64) >> 20
    starts = [*np.flatnonzero(np.diff(piece, prepend=-1)), batch.num_rows]
    for start, stop in zip(starts, starts[1:]):
        yield batch.slice(start, stop - start)


def cut_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two of ``bounds``."""
    offsets = ((bounds - bounds[0]) * values.itemsize).astype("<i4")
    data = np.ascontiguousarray(values[bounds[0]:bounds[-1]])
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def code_texts(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: a row per word with its number, training count and ids, and a row per text with its word numbers.

    Each block is one batch of words, followed by batches of texts.
    """
    encoder, block, size = shared_encoder(tokenizer_json), TaskContext.get().partitionId() << 32, 0
    held: list[tuple[pa.Array, pa.Array, np.ndarray, pa.Array]] = []

    def rows(length: int, **columns) -> pa.RecordBatch:
        columns["block"] = np.full(length, block)
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(length, f.type)
                                           for f in CODED_FIELDS], schema=CODED_FIELDS)

    def coded() -> Iterator[pa.RecordBatch]:
        docs, outs, lengths, words = zip(*held)
        docs, outs, lengths = pa.concat_arrays(docs), pa.concat_arrays(outs), np.concatenate(lengths)
        numbered = pa.concat_arrays(words).dictionary_encode()
        codes, words = numbered.indices.to_numpy().astype("<i4"), numbered.dictionary
        learned = np.repeat(~outs.to_numpy(zero_copy_only=False), lengths)
        counts = np.bincount(codes[learned], minlength=len(words))
        packed = pa.array([encoder[w] for w in words.to_numpy(zero_copy_only=False)], pa.binary())
        yield rows(len(words), word=words, at=np.arange(len(words)), n=counts, ids=packed)
        table, bounds = WordTable.of(counts, packed), np.append(0, np.cumsum(lengths))
        for i in range(0, len(docs), 500):
            own = bounds[i:i + 501]
            part = codes[own[0]:own[-1]]
            upto = np.append(0, np.cumsum(table.sizes[part]))
            ids = cut_bytes(table.spell(part).astype("<u4"), upto[own - own[0]])
            out = outs[i:i + 500]
            yield rows(len(out), doc_id=docs[i:i + 500], held_out=out, codes=cut_bytes(codes, own),
                       ids=pc.if_else(out, pa.scalar(None, pa.binary()), ids))

    for batch in batches:
        for texts in text_slices(batch):
            parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.column("text").cast(pa.string())))
            words = parts.flatten()
            real = pc.not_equal(words, "")
            lengths = np.bincount(pc.list_parent_indices(parts).filter(real).to_numpy(), minlength=len(parts))
            held.append((texts.column("doc_id"), texts.column("held_out"), lengths, words.filter(real)))
            size += pc.sum(pc.binary_length(texts.column("text"))).as_py()
            if size >= BLOCK_BYTES:
                yield from coded()
                held.clear()
                block, size = block + 1, 0
    if held:
        yield from coded()


def packed_rows(**columns) -> bytes:
    """Rows as one compressed value, so that Spark moves many words at a time."""
    rows, sink = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpacked_rows(value: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``code_texts`` as they are stored: many words or texts in a row, and the ids to learn from."""
    for rows in batches:
        if not rows.num_rows:
            continue
        columns = {}
        if rows.column("codes").null_count:
            words, n, ids = (rows.column(c) for c in ("word", "n", "ids"))
            part = np.fromiter(map(crc32, words.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.int64, len(words)) % WORD_PARTS
            order = np.argsort(part, kind="stable")
            table = WordTable.of(n.to_numpy(), ids)
            first = np.append(table.ids, 0)[table.starts]  # of no use for words without ids
            used, starts = np.unique(part[order], return_index=True)
            dealt = np.split(order, starts[1:])
            columns["part"] = [None, *used]
            columns["words"] = [None, *(packed_rows(
                word=words.take(pa.array(own)), step=np.diff(own, prepend=0).astype(np.int32), n=table.counts[own],
                first=first[own].astype(np.int32), size=table.sizes[own].astype(np.int32)) for own in dealt)]
            columns["spelled"] = [packed_rows(n=n, ids=ids), *[None] * len(dealt)]
        else:
            ids = rows.column("ids").drop_null()
            columns["texts"] = [packed_rows(**{c: rows.column(c) for c in ("doc_id", "held_out", "codes")}), *[None] * len(ids)]
            columns["ids"] = pa.concat_arrays([pa.nulls(1, pa.binary()), ids])
        size = len(next(iter(columns.values())))
        columns["block"] = [rows.column("block")[0].as_py()] * size
        yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                          for f in STORED_FIELDS], schema=STORED_FIELDS)


def count_words(rows: pa.Table) -> pa.Table:
    """Training counts, over all blocks, of one part of all words: a row for each block.

    A row without a block has the different training words.
    """
    found = [unpacked_rows(w) for w in rows["words"]]
    word, step, n, first, size = (pa.concat_arrays([f.column(c) for f in found]) for c in ("word", "step", "n", "first", "size"))
    numbered = word.dictionary_encode()
    numbers = numbered.indices.to_numpy()
    sums = np.bincount(numbers, n.to_numpy()).astype(np.int64)
    place = np.empty(len(sums), np.int64)
    place[numbers] = np.arange(len(numbers))  # any of a word's places will do
    known = place[sums > 0]
    totals, ends = sums[numbers], np.cumsum([len(f) for f in found])
    counted = [packed_rows(first=first.to_numpy()[known], size=size.to_numpy()[known], n=totals[known]),
               *(packed_rows(step=step[e - len(f):e], n=totals[e - len(f):e]) for e, f in zip(ends, found))]
    return pa.table({"block": pa.array([None, *rows["block"].to_pylist()], pa.int64()), "counts": pa.array(counted, pa.binary())})


def _words(text: bytes) -> list[str]:
    """Words between ASCII white space, A-Z in lower case."""
    return [w.decode() for w in text.lower().split()]


def score_texts(docs: DataFrame, held_out, tokenizer_path: str, examples: int = 600) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by its words' counts and by the model.

    ``held_out`` is a condition; rows that meet it are scored but not learned
    from.  Word and subword counts and the attention cover all other rows; the
    attention starts from a fit to about ``examples`` of them.  Returns doc_id, held_out, n_tokens (words and
    one end), n_known, train_tokens, base_score and score (both log10).  NULL and
    empty texts are one end token.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    from tokenizers import Tokenizer

    size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    end = size - 1
    closing = np.array([end], "<u4").tobytes()
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"), held_out.alias("held_out"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_blocks(code_texts(batches, tokenizer_json))

    folder = work_dir(spark, "word-counts")
    schema = from_arrow_schema(STORED_FIELDS)
    texts.mapInArrow(code, schema).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.schema(schema).parquet(f"{folder}/blocks")
    learned = blocks.where("ids IS NOT NULL")
    ends = learned.count()
    (blocks.where("words IS NOT NULL").select("part", "block", "words").groupBy("part")
     .applyInArrow(count_words, "block long, counts binary").write.parquet(f"{folder}/words"))
    words = spark.read.schema("block long, counts binary").parquet(f"{folder}/words")

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for rows in batches:
            for own in map(unpacked_rows, rows.column("spelled")):
                table = WordTable.of(own["n"].to_numpy(), own["ids"])
                counts += np.bincount(table.ids, np.repeat(table.counts, table.sizes), size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int32()), "n": counts[used]})

    def count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By first id, then by number of ids; longer words are too rare to tell apart.
        n, kinds = np.zeros((2, size + 66))
        for rows in batches:
            for own in map(unpacked_rows, rows.column("counts")):
                first, sizes, counts = (own[c].to_numpy() for c in ("first", "size", "n"))
                for key, some in ((first, sizes > 0), (size + np.minimum(sizes, 65), slice(None))):
                    n += np.bincount(key[some], counts[some], len(n))
                    kinds += np.bincount(key[some], minlength=len(n))
        used = np.flatnonzero(kinds)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int32()), "n": n[used], "kinds": kinds[used]})

    # One row per id of the vocabulary at most.
    corpus, (begun, kinds) = np.zeros(size), np.zeros((2, size + 66))
    for row in blocks.where("spelled IS NOT NULL").select("spelled").mapInArrow(count_ids, "id int, n double").groupBy("id").sum("n").collect():
        corpus[row.id] = row[1]
    for row in words.where("block IS NULL").select("counts").mapInArrow(
            count_kinds, "id int, n double, kinds double").groupBy("id").sum("n", "kinds").collect():
        begun[row.id], kinds[row.id] = row[1:]
    train_tokens, distinct = int(begun[size:].sum()) + ends, int(kinds[size:].sum()) + (ends > 0)
    by_size = kinds[size:].copy()
    by_size[[0, 65]] = 0
    begun, kinds = begun[:size], kinds[:size]
    for counts, n in ((corpus, ends), (begun, ends), (kinds, ends > 0)):
        counts[end] += n

    share = min(1.0, examples / max(ends, 1))
    sample = texts.where(~F.col("held_out")).where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text")
    encoder = shared_encoder(tokenizer_json)
    model = train([np.frombuffer(closing + b"".join(encoder[w] for w in _words(bytes(r.text))) + closing, "<u4")
                   .astype(np.int64) for r in sample.collect()], corpus)
    if ends:
        model = fit_to_ids(model, learned, corpus)
    sent = spark.sparkContext.broadcast((model.scorer(), begun, kinds, by_size))
    scale = np.log10(train_tokens + distinct + 1)

    def score(rows: pa.Table, words: pa.Table) -> pa.Table:
        scorer, begun, kinds, by_size = sent.value
        # A block of empty texts has no words of its own.
        ids = pa.concat_arrays([*(unpacked_rows(s)["ids"] for s in rows["spelled"].drop_null()), pa.array([closing], pa.binary())])
        texts = pa.Table.from_batches(map(unpacked_rows, rows["texts"].drop_null()))
        counts = np.zeros(len(ids), np.int64)
        for found in map(unpacked_rows, words["counts"]):
            counts[np.cumsum(found["step"].to_numpy())] = found["n"].to_numpy()
        counts[-1] = ends
        table = WordTable.of(counts, ids)
        parts = []
        for i in range(0, len(texts), 100):
            found = [np.append(np.frombuffer(c, "<i4"), len(ids) - 1) for c in texts["codes"][i:i + 100].to_pylist()]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            starts, counts = np.cumsum(sizes) - sizes, table.counts[np.concatenate(found)]
            scores = with_copies(found, word_scores(found, table, scorer, begun, kinds, by_size, train_tokens))
            parts.append((sizes, np.add.reduceat((counts > 0).astype(np.int64), starts),
                          np.full(len(found), train_tokens), np.add.reduceat(np.log10(counts + 1) - scale, starts),
                          np.add.reduceat(scores, starts)))
        columns = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0)] * 5
        types = [pa.int64()] * 3 + [pa.float64()] * 2
        return pa.table([texts["doc_id"], texts["held_out"], *(pa.array(c).cast(t) for c, t in zip(columns, types))],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = blocks.where("texts IS NOT NULL OR spelled IS NOT NULL").select("block", "texts", "spelled")
    return scored.groupBy("block").cogroup(words.where("block IS NOT NULL").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of ``documents``, learned from six sevenths of them."""
    return score_texts(read_documents(spark, data_dir), id_remainder("doc_id", 7) == 2,
                       tokenizer_file("word_bpe_49k.json"))
