"""A hidden Markov language model, trained by Baum-Welch over all partitions of a corpus.

Latent states emit word classes: each of the most frequent words is a class, and the other words are
classed by their last letters. Within its class a word has its share of the class's training count.
So the trained tables have a fixed size, while the word counts behind them cover the whole corpus and
stay distributed. A scaled forward recursion gives the exact likelihood of each whole text.

Texts are coded once into blocks: a block holds the distinct words of some texts and, per token, the
number of its word. Every later pass reads the blocks, and counts travel once per block and word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrays import in_step, lower, prefix_sums, slices, span_hashes, text_bytes, word_spans
from clickwise.session import new_work_dir

STATES = 8
TURNS = 6
#: Words with a class of their own, and classes of last letters for the rest.
FREQUENT, SHAPES = 4096, 1024
#: Training takes expected counts over stretches of so many tokens; scoring never cuts a text.
STRETCH = 512
#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: The word that stands for the end of a text.
END = 0

_BLOCK = (
    "block long, docs array<long>, held_out array<boolean>, sizes array<long>, codes binary, "
    "words array<long>, counts array<long>"
)


@dataclass
class Parameters:
    """Probabilities of the first state, of the next state and of each class in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _code_type(words: int) -> type:
    """The smallest type that numbers the distinct words of a block."""
    return np.uint16 if words <= 1 << 16 else np.int32


def numbered_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a block (doc_id, text, ...), the number of each token's word, and the tokens of each text.

    Words are numbered slice by slice, so only their numbers are held for the whole block.
    """
    found, codes, sizes = [], [], []
    for part in slices(iter([block]), 1):
        raw, bounds = text_bytes(part.column(1))
        starts, ends, first = word_spans(raw, bounds)
        small = lower(raw)
        last = small[ends - 1].astype(np.uint64) * np.uint64(31) + small[np.maximum(ends - 2, starts)]
        hashes = span_hashes(prefix_sums(small), starts, ends) // np.uint64(SHAPES) * np.uint64(SHAPES)
        own, code = np.unique(np.insert(hashes + last % np.uint64(SHAPES), first[1:], END), return_inverse=True)
        found.append(own)
        codes.append(code.astype(np.int32))
        sizes.append(np.diff(first) + 1)
    words = np.unique(np.concatenate(found))
    codes = [np.searchsorted(words, own).astype(np.int32)[code] for own, code in zip(found, codes)]
    return words, np.concatenate(codes), np.concatenate(sizes)


def _coded(docs: DataFrame) -> DataFrame:
    """Blocks of coded texts (doc_id, text, held_out) with each distinct word's count in training."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, 1, BLOCK_BYTES):
            docs, held = batch.column(0), np.asarray(batch.column(2).to_pylist(), bool)
            words, codes, sizes = numbered_words(batch)
            counts = np.bincount(codes[np.repeat(~held, sizes)], minlength=len(words))
            one = lambda values: pa.array([values])
            yield pa.RecordBatch.from_arrays(
                [
                    one(block), pa.array([docs.to_pylist()], pa.list_(pa.int64())), one(held), one(sizes),
                    one(codes.astype(_code_type(len(words))).tobytes()), one(words.view(np.int64)), one(counts),
                ],
                [f.split()[0] for f in _BLOCK.split(", ")],
            )
            block += 1

    return docs.select("doc_id", "text", "held_out").mapInArrow(code, _BLOCK)


def _classes(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The class of each word; `frequent` are the sorted frequent words."""
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, at, len(frequent) + (words % np.uint64(SHAPES)).astype(np.int64))


def _forward(p: Parameters, classes: np.ndarray, first: np.ndarray, keep: bool) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward probabilities of all tokens (if kept) and the scale of each; `first` bounds the sequences."""
    order, active = in_step(np.diff(first))
    at = first[:-1][order]
    scale = np.ones(len(classes))
    kept = np.empty((len(classes) if keep else 0, len(p.start)), p.emit.dtype)
    emit = np.ascontiguousarray(p.emit.T)
    now = np.broadcast_to(p.start, (len(order), len(p.start)))
    for t, n in enumerate(active):
        here = at[:n] + t
        now = (now[:n] @ p.move if t else now[:n]) * emit[classes[here]]
        total = now.sum(axis=1)
        now /= total[:, None]
        scale[here] = total
        if keep:
            kept[here] = now
    return kept, scale


def _stretches(sizes: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of a block are trained on, and the bounds of the stretches among them."""
    take = np.repeat(~held, sizes)
    place = np.arange(len(take)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return take, np.append(np.flatnonzero((place % STRETCH == 0)[take]), take.sum())


def expected_counts(p: Parameters, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of first states, moves and emissions over some sequences, in one flat array."""
    forward, scale = _forward(p, classes, first, True)
    order, active = in_step(np.diff(first))
    at = first[:-1][order]
    emit = np.ascontiguousarray(p.emit.T)
    back = np.ones((len(order), len(p.start)), p.emit.dtype)
    moves = np.zeros_like(p.move)
    for t in range(len(active) - 1, 0, -1):
        here = at[: active[t]] + t
        ahead = back[: active[t]] * emit[classes[here]] / scale[here, None].astype(p.emit.dtype)
        moves += forward[here - 1].T @ ahead
        back[: active[t]] = ahead @ p.move.T
        forward[here - 1] *= back[: active[t]]
    emissions = [np.bincount(classes, state, p.emit.shape[1]) for state in forward.T]
    return np.concatenate([forward[first[:-1]].sum(axis=0), (moves * p.move).ravel(), *emissions])


def _parameters(counts: np.ndarray, states: int) -> Parameters:
    """Probabilities from expected counts; one is added to each move, and a little to each emission by the class's overall share."""
    start, move, emit = np.split(counts, [states, states + states * states])
    move, emit = move.reshape(states, states) + 1, emit.reshape(states, -1)
    emit = emit + 50 * (emit.sum(axis=0) + 0.01) / (emit.sum() + 0.01 * emit.shape[1])
    share = lambda x: (x / x.sum(axis=-1, keepdims=True)).astype(np.float32)
    return Parameters(share(start + 1), share(move), share(emit))


def _train(blocks: DataFrame, frequent: np.ndarray, totals: np.ndarray, states: int, turns: int) -> Parameters:
    """Baum-Welch from a fixed random start; each turn sums the counts of all training texts on the cluster."""
    size = len(totals)
    noise = np.random.default_rng(7).gamma(1.0, size=(states, size))
    p = _parameters(np.concatenate([np.ones(states), (np.eye(states) * 50 * states + 1).ravel(), (noise * (totals + 0.01)).ravel()]), states)
    for _ in range(turns):

        def count(batches: Iterator[pa.RecordBatch], p: Parameters = p) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + states * size)
            for batch in batches:
                for row in range(batch.num_rows):
                    held, sizes, codes, words = (batch.column(k)[row] for k in range(4))
                    take, first = _stretches(np.asarray(sizes.values), np.asarray(held.values.to_numpy(False), bool))
                    kinds = _classes(np.asarray(words.values).view(np.uint64), frequent)
                    if len(first) > 1:
                        codes = np.frombuffer(codes.as_buffer(), _code_type(len(words.values)))
                        total += expected_counts(p, kinds[codes[take]], first)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

        summed = (
            blocks.select("held_out", "sizes", "codes", "words")
            .mapInArrow(count, "at long, n double")
            .groupBy("at")
            .agg(F.sum("n").alias("n"))
            .toPandas()
        )
        if not len(summed):
            break
        counts = np.zeros(states + states * states + states * size)
        counts[summed["at"]] = summed["n"]
        p = _parameters(counts, states)
    return p


def score_texts(docs: DataFrame, held_out: Column, states: int = STATES, turns: int = TURNS) -> DataFrame:
    """Train on the texts that are not held out, and score every whole text.

    Tokens are words with A-Z in lower case, then one end. Returns doc_id, held_out, n_tokens, n_known
    (seen in training), train_tokens, base_score (log10 by single-word counts plus one) and score (the
    model's log10 probability). A null or empty text is its end alone; repeated rows each count and
    each give a row; other columns are ignored. Tables are written to the shared work folder.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "hidden-markov")
    _coded(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    # Only words of the training texts are counted, and a word's last bits are its shape.
    uses = blocks.select(F.expr("inline(arrays_zip(words, counts))")).filter("counts > 0")
    counted = uses.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n"))
    counted.write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts").withColumn("shape", F.col("word").bitwiseAND(SHAPES - 1))

    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").collect()
    frequent = np.sort(np.array([r.word for r in top] or [END], np.int64).view(np.uint64))
    number = {word: i for i, word in enumerate(frequent.view(np.int64).tolist())}
    types, tokens = np.zeros(len(frequent) + SHAPES), np.zeros(len(frequent) + SHAPES)
    for r in top:
        types[number[r.word]], tokens[number[r.word]] = 1, r.n
    rare = counted.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    for r in rare:
        types[len(frequent) + r["shape"]], tokens[len(frequent) + r["shape"]] = r["types"], r["n"]
    all_tokens, all_types = sum(r["n"] for r in rare), sum(r["types"] for r in rare)
    shape_of = counted.join(F.broadcast(spark.createDataFrame(top or [(0, 0)], "word long, n long").select("word")), "word").groupBy("shape")
    for r in shape_of.agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        types[len(frequent) + r["shape"]] -= r["types"]
        tokens[len(frequent) + r["shape"]] -= r["n"]

    p = _train(blocks, frequent, tokens, states, turns)
    exact = Parameters(*(x.astype(float) / x.astype(float).sum(axis=-1, keepdims=True) for x in (p.start, p.move, p.emit)))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, held, sizes, codes, words, known = (batch.column(k)[row] for k in range(6))
                words = np.asarray(words.values).view(np.uint64)
                count = np.zeros(len(words))
                if known.is_valid:
                    seen = known.values
                    count[np.asarray(seen.field("at"))] = np.asarray(seen.field("n"))
                kinds = _classes(words, frequent)
                within = np.where(kinds < len(frequent), 1.0, (count + 1) / (tokens[kinds] + types[kinds] + 1))
                codes, sizes = np.frombuffer(codes.as_buffer(), _code_type(len(words))), np.asarray(sizes.values)
                first = np.append(0, np.cumsum(sizes))
                scale = _forward(exact, kinds[codes], first, False)[1]
                total = lambda values, first=first: np.add.reduceat(values, first[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.values, held.values, pa.array(sizes), pa.array(total((count > 0)[codes].astype(np.int64))),
                        pa.array(np.full(len(sizes), all_tokens, np.int64)),
                        pa.array(total(np.log10((count + 1) / (all_tokens + all_types + 1))[codes])),
                        pa.array(total(np.log10(scale) + np.log10(within)[codes])),
                    ],
                    [f.split()[0] for f in schema.split(", ")],
                )

    known = blocks.select("block", F.posexplode("words").alias("at", "word")).join(counted.select("word", "n"), "word")
    known = known.groupBy("block").agg(F.collect_list(F.struct("at", "n")).alias("known"))
    # A task holds all its blocks at once, so each is to get few of them.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // 2 + 1)
    return (
        blocks.repartition(parts, "block")
        .join(known, "block", "left")
        .select("docs", "held_out", "sizes", "codes", "words", "known")
        .mapInArrow(score, schema)
    )
