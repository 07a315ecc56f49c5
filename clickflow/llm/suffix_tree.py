"""Language-model scores by a probabilistic suffix tree over the words of a corpus.

The tree grows one word of context at a time. A context is extended only where it is frequent and where what
follows it diverges from what its own suffix predicts. Its nodes grow with the corpus, so no task holds them all:
documents lie in blocks of a few megabytes, a block sends each of its distinct contexts once with the words after it,
packed into parts by hash. A part sees all that follows its contexts, so it also decides which of them the tree keeps.
As a block can tell again what it asked, answers hold only numbers, in the order of the questions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.blocks import BLOCK, answer, ask, block_number
from clickflow.llm.components import saved
from clickflow.llm.words import bundles, lower_ascii, mix, text_blocks, word_hashes, word_spans

#: A context of so many words at most.
DEPTH = 2
DISCOUNT = 0.5
_BLOCK_BYTES = 8 << 20
_MOST_PARTS = 4096
#: What follows a context goes to one part, for a frequent one to a part for each so many occurrences.
_SHARE = 1 << 18
#: Stands for the end of a text, and before its first word.
_END = np.uint64(1)
#: Contexts are told apart by 63 bits of hash; the last bit marks those that several parts share.
_SHARED = np.uint64(1)
#: The words after one context are told apart by 32 bits: the most frequent ones by small numbers, others by hash.
_WORD_BITS = np.uint64(32)
_NUMBERED = 1 << 16
#: Expected counts travel as whole numbers: so many steps for a factor of ten, from 10 ** -16 up.
_STEPS, _LOWEST = 16, 16


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers from 0 up, compressed byte by byte of equal weight."""
    small = [column.astype(np.min_scalar_type(int(column.max(initial=0)))) for column in columns]
    shapes = np.array([len(small), *(x for column in small for x in (len(column), column.itemsize))], np.uint64)
    return zstandard.compress(b"".join([shapes.tobytes(), *(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in small)]))


def unpacked(stored: bytes) -> list[np.ndarray]:
    """The columns, in the smallest unsigned types that hold them."""
    data = np.frombuffer(zstandard.decompress(stored), np.uint8)
    number = int(data[:8].view(np.uint64)[0])
    shapes = data[8 : 8 + 16 * number].view(np.uint64).astype(np.int64).reshape(number, 2)
    columns, at = [], 8 + 16 * number
    for length, size in shapes.tolist():
        planes = data[at : at + length * size].reshape(size, length)
        columns.append(planes.T.copy().view(f"u{size}").reshape(length))
        at += length * size
    return columns


def _steps(values: np.ndarray) -> np.ndarray:
    """Differences that `np.cumsum` of the same type turns back."""
    return np.diff(values, prepend=values.dtype.type(0))


def _steps_within(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Differences within groups of the given sizes; a group's first value stays as it is."""
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    steps = _steps(values)
    steps[first] = values[first]
    return steps


def _summed_within(steps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The 32-bit values whose differences `_steps_within` gave."""
    sums = np.cumsum(steps, dtype=np.uint32)
    return sums - np.repeat(np.append(np.uint32(0), sums)[np.cumsum(sizes) - sizes], sizes)


def _most_first(counts: np.ndarray) -> np.ndarray:
    """Where the highest count stands, then the next one, and so on."""
    return np.argsort(-counts.astype(np.int64), kind="stable")


def _ranks(counts: np.ndarray) -> np.ndarray:
    """The place of each count among all in descending order, from 0."""
    ranks = np.empty(len(counts), np.int64)
    ranks[_most_first(counts)] = np.arange(len(counts))
    return ranks


def _begins(values: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _stored_blocks(docs: DataFrame, id_type: str) -> DataFrame:
    """A row for each block: its documents without their texts, its distinct words with their counts, and all tokens.

    A token is its word's place by count, as small numbers take little room.
    """

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for ordinal, rows in enumerate(bundles(batches, "text", _BLOCK_BYTES)):
            tokens, sizes = [np.array([_END])], []
            for batch in rows.to_batches():
                for _, data, offsets in text_blocks(batch, "text"):
                    data = lower_ascii(data)
                    starts, ends, bounds = word_spans(data, offsets)
                    tokens.append(np.insert(word_hashes(data, starts, ends), bounds[1:], _END))
                    sizes.append(np.diff(bounds) + 1)
            words, places, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
            own = rows.select(["id", "trained"]).combine_chunks()
            documents = pa.StructArray.from_arrays([own["id"].combine_chunks(), own["trained"].combine_chunks(), pa.array(np.concatenate(sizes))], ["id", "trained", "n_tokens"])
            planes = _ranks(counts)[places].astype(np.uint32).view(np.uint8).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([first + ordinal], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
                    pa.array([packed(_steps(words), counts)], pa.binary()), pa.array([zstandard.compress(planes.tobytes())], pa.binary()),
                ],
                [BLOCK, "documents", "words", "places"],
            )

    return docs.mapInArrow(stored, f"{BLOCK} long, documents array<struct<id: {id_type}, trained: boolean, n_tokens: long>>, words binary, places binary")


def _in_place(blocks: DataFrame, number: int) -> DataFrame:
    """The blocks, saved by their number, so that answers come to them and they are never shuffled again.

    Spark forgets how saved rows are dealt if it may change the plan while it runs.
    """
    conf = blocks.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return saved(blocks.repartition(max(min(2 * number, 20_000), int(conf.get("spark.sql.shuffle.partitions"))), BLOCK))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


class _Block:
    """A block's tokens with what the tree's answers so far say about them."""

    def __init__(self, block: pa.Table, parts: int, least_context: int, least_next: int):
        self.parts, self.least_context, self.least_next = parts, least_context, least_next
        self.number = block[BLOCK][0].as_py()
        self.documents = block["documents"].combine_chunks().flatten()
        steps, counts = unpacked(block["words"][0].as_py())
        self.words = np.cumsum(steps, dtype=np.uint64)
        planes = np.frombuffer(zstandard.decompress(block["places"][0].as_py()), np.uint8).reshape(4, -1)
        self.places = _most_first(counts).astype(np.int32)[np.ascontiguousarray(planes.T).view(np.int32)[:, 0]]
        self.sizes = self.documents.field("n_tokens").to_numpy()
        # The first token only stands before the first text.
        self.trained = np.append(False, np.repeat(self.documents.field("trained").to_numpy(zero_copy_only=False), self.sizes))

    def _table(self, stored: dict[int, bytes]) -> pa.Table:
        return pa.table({BLOCK: pa.array(np.full(len(stored), self.number)), "part": pa.array(stored, pa.int32()), "packed": pa.array(stored.values(), pa.binary())})

    def _answers(self, answers: pa.Table, level: int) -> dict[int, list[np.ndarray]]:
        own = answers.filter(pc.equal(answers["level"], level))
        return {part: unpacked(stored.as_py()) for part, stored in zip(own["part"].to_pylist(), own["packed"], strict=True)}

    def _words_by_part(self) -> dict[int, np.ndarray]:
        """The places of the distinct words that each part is asked about."""
        part = (mix(self.words) % np.uint64(self.parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        begins = _begins(part[order])
        return dict(zip(part[order][begins].tolist(), np.split(order, begins[1:]), strict=True))

    def word_questions(self) -> pa.Table:
        """How often each distinct word stands in the block's training texts."""
        counts = np.bincount(self.places[self.trained], minlength=len(self.words))
        return self._table({part: packed(_steps(self.words[own]), counts[own]) for part, own in self._words_by_part().items()})

    def learn(self, answers: pa.Table, tokens: int, words: int, shared: list[tuple[np.ndarray, np.ndarray]], asking: int = DEPTH + 1) -> None:
        """Sets each token's probability after the longest retained context, as far as the tree has grown.

        While the tree grows it stops at contexts of `asking` words, about which `run_questions` asks then.
        `shared` has for each level the retained contexts that several parts share, and what is taken there.
        """
        known, found = np.zeros(len(self.words), np.int64), self._answers(answers, 0)
        numbers = (mix(self.words) >> _WORD_BITS | np.uint64(1 << 31)).astype(np.uint32)
        for part, own in self._words_by_part().items():
            known[own], places = found[part]
            numbered = np.flatnonzero(places)
            numbers[own[numbered]] = places[numbered].astype(np.uint32) * np.uint32(self.parts) + np.uint32(part)
        seen, token = known[self.places], self.words[self.places]
        self.known = seen > 0
        self.base = (seen + 0.5) / (tokens + 0.5 * (words + 1))
        common = seen >= max(self.least_next, 1)
        self.chance, keys, open_ = self.base.copy(), token, np.ones(len(token), bool)
        for level in range(1, DEPTH + 1):
            # How often the words before each token stand there.
            around = np.append(0, seen[:-1])
            open_ &= around >= max(self.least_context, 1)
            if level > 1:
                open_[1:] &= token[:-1] != _END
            at = np.flatnonzero(open_)
            around = around[at]
            context = mix(keys[at - 1]) & ~_SHARED | (around >= _SHARE)
            self.asked = np.flatnonzero((seen[at] > 0) & common[at])
            self._deal(context, around, numbers[self.places[at[self.asked]]])
            if level == asking:
                first = self.asked[self.first]
                self.expected = around[first] * self.chance[at[first]]
                self.asked = at[self.asked]
                return
            taken, after = self._answered(self._answers(answers, level), *shared[level - 1])
            seen = np.zeros(len(token), np.int64)
            seen[at[self.asked]] = after[self.which]
            if level < DEPTH:
                keys = np.zeros(len(token), np.uint64)
                keys[at] = mix(context) ^ token[at]
            taken = taken[self.context_of]
            kept = taken > 0
            at, around, taken = at[kept], around[kept], taken[kept]
            # At least one discount is left for shorter contexts.
            left = np.maximum(1 - taken / around, DISCOUNT / around)
            self.chance[at] = np.maximum(seen[at] - DISCOUNT, 0) / around + left * self.chance[at]
            open_ = np.zeros(len(token), bool)
            open_[at] = True

    def _deal(self, context: np.ndarray, around: np.ndarray, asked: np.ndarray) -> None:
        """Finds the distinct contexts, the distinct words asked for after each (runs), and the parts that they go to.

        A context that one part judges goes there even if no word is asked for after it.
        """
        self.contexts, first, self.context_of = np.unique(context, return_index=True, return_inverse=True)
        shares = 1 + around[first].astype(np.uint64) // np.uint64(_SHARE)
        after = self.context_of[self.asked].astype(np.uint64) << _WORD_BITS | asked
        runs, self.first, self.which = np.unique(after, return_index=True, return_inverse=True)
        of, self.next = (runs >> _WORD_BITS).astype(np.int64), runs.astype(np.uint32)
        parts = np.uint64(self.parts)
        part = (mix(self.contexts[of] + self.next % shares[of]) % parts).astype(np.int64)
        alone = np.flatnonzero(shares == 1)
        places = np.concatenate((part << 32 | of, (mix(self.contexts[alone]) % parts).astype(np.int64) << 32 | alone))
        places, sizes = np.unique(places, return_counts=True)
        sent = places & 0xFFFFFFFF
        sizes -= shares[sent] == 1
        begins, order = _begins(places >> 32), np.argsort(part, kind="stable")
        ends = np.cumsum(np.add.reduceat(sizes, begins)) if len(begins) else begins
        #: For each part its contexts in ascending order, how many runs each has, and the runs.
        self.dealt = list(
            zip((places[begins] >> 32).tolist(), np.split(sent, begins[1:]), np.split(sizes, begins[1:]), np.split(order, ends[:-1]), strict=False)
        )

    def run_questions(self) -> pa.Table:
        """For each part the contexts, and the runs with their own counts and those that shorter contexts lead to expect."""
        counts = np.bincount(self.which, weights=self.trained[self.asked], minlength=len(self.next)).astype(np.int64)
        expected = np.rint(_STEPS * (np.log10(np.maximum(self.expected, 1e-15)) + _LOWEST)).astype(np.int64)
        return self._table(
            {part: packed(_steps(self.contexts[own]), sizes, _steps_within(self.next[runs], sizes), counts[runs], expected[runs]) for part, own, sizes, runs in self.dealt}
        )

    def _answered(self, answers: dict[int, list[np.ndarray]], shared: np.ndarray, shared_taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is taken from each context's probability, 0 if it is not retained, and the count of each run."""
        taken, counts = np.zeros(len(self.contexts)), np.zeros(len(self.next), np.int64)
        for part, own, _, runs in self.dealt:
            taken[own], counts[runs] = answers[part]
        taken *= DISCOUNT
        _, here, there = np.intersect1d(self.contexts, shared, assume_unique=True, return_indices=True)
        taken[here] = shared_taken[there]
        return taken, counts


_QUESTIONS = f"{BLOCK} long, part int, packed binary"
_SUMS = "context long, seen long, different long, divergence double"


def _with_sums(part: pa.Table, answers: list[bytes], *sums: np.ndarray) -> pa.Table:
    """The answers to a part's questions, and after them rows of sums."""
    blank, more = [None] * len(sums[0]), pa.nulls(len(answers))
    columns = {BLOCK: part[BLOCK].to_pylist() + blank, "part": part["part"].to_pylist() + blank, "packed": answers + blank}
    types = {BLOCK: pa.int64(), "part": pa.int32(), "packed": pa.binary()}
    names = {"context": pa.int64(), "seen": pa.int64(), "different": pa.int64(), "divergence": pa.float64()}
    return pa.table(
        {name: pa.array(values, types[name]) for name, values in columns.items()}
        | {name: pa.concat_arrays([more.cast(kind), pa.array(values).cast(kind)]) for (name, kind), values in zip(names.items(), sums, strict=True)}
    )


def _word_counts(parts: int):
    """Counts a part's words in all training texts, numbers the most frequent ones from 1, and sums up."""

    def counted(part: pa.Table) -> pa.Table:
        own = [unpacked(stored.as_py()) for stored in part["packed"]]
        words, which = np.unique(np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps, _ in own]), return_inverse=True)
        totals = np.bincount(which, weights=np.concatenate([counts for _, counts in own]), minlength=len(words)).astype(np.int64)
        places = 1 + _ranks(totals)
        places[places * parts > _NUMBERED] = 0
        bounds = np.cumsum([len(steps) for steps, _ in own])[:-1]
        answers = [packed(*found) for found in zip(np.split(totals[which], bounds), np.split(places[which], bounds), strict=True)]
        return _with_sums(part, answers, np.array([0]), np.array([totals.sum()]), np.array([np.count_nonzero(totals)]), np.array([0.0]))

    return counted


def _judged(least_context: int, least_next: int, divergence: float, last: bool):
    """Judges a part's contexts and counts their runs; contexts that several parts share give rows of sums."""

    def judged(part: pa.Table) -> pa.Table:
        own = [unpacked(stored.as_py()) for stored in part["packed"]]
        bounds = [np.cumsum([len(columns[k]) for columns in own])[:-1] for k in (0, 2)]
        contexts, context_of = np.unique(np.concatenate([np.cumsum(columns[0], dtype=np.uint64) for columns in own]), return_inverse=True)
        runs = np.repeat(context_of, np.concatenate([columns[1] for columns in own])).astype(np.uint64) << _WORD_BITS
        runs |= np.concatenate([_summed_within(columns[2], columns[1]) for columns in own])
        counts, expected = (np.concatenate([columns[k] for columns in own]) for k in (3, 4))
        del own
        runs, first, which = np.unique(runs, return_index=True, return_inverse=True)
        totals = np.bincount(which, weights=counts, minlength=len(runs))
        totals[totals < least_next] = 0
        of, likely = (runs >> _WORD_BITS).astype(np.int64), 10.0 ** (expected[first] / _STEPS - _LOWEST)
        deviance = np.where(totals > 0, totals * np.log(np.maximum(totals, 1) / likely) - totals + likely, 0)
        seen, different, deviance = (np.bincount(of, weights=x, minlength=len(contexts)) for x in (totals, totals > 0, deviance))
        shared = (contexts & _SHARED) > 0
        retained = ~shared & (different > 0) & (deviance >= divergence * different)
        taken = np.where(retained, seen / DISCOUNT - different, 0).astype(np.int64)
        # Other counts change no probability and open no longer context.
        totals[~(retained | shared)[of] & (last | (totals < least_context))] = 0
        answers = [packed(*found) for found in zip(np.split(taken[context_of], bounds[0]), np.split(totals.astype(np.int64)[which], bounds[1]), strict=True)]
        return _with_sums(part, answers, contexts[shared].view(np.int64), seen[shared], different[shared], deviance[shared])

    return judged


def score_texts(
    docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text", least_context: int = 20, least_next: int = 2, divergence: float = 2.0
) -> DataFrame:
    """Scores all texts by a model of those for which the SQL condition `training` holds.

    Tokens are words (runs of characters other than the space and the ASCII controls 9 to 13, A-Z in
    lower case) and one end per text. A context of one or two words is retained if it occurs `least_context`
    times, its own suffix is retained, and the words seen `least_next` times after it differ from what the
    suffix predicts: their deviance must reach `divergence` for each. A token's probability comes from the
    longest retained context; what is discounted there goes to the next shorter one, at last to word counts.
    Word counts are exact up to equal 64-bit hashes, contexts up to equal hashes of 63 bits. All scores are finite.

    Returns the id, `trained`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability by smoothed word counts alone) and `score`. Null texts are empty; a null
    condition counts as false. Every row gives a row, repeated ones too. A text of any length is scored whole
    by one task, which holds about 200 bytes for each of its words.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.expr(training), F.lit(False)).alias("trained"))
    number = block_number(rows, "text", _BLOCK_BYTES)
    parts = min(_MOST_PARTS, number)
    blocks = _in_place(_stored_blocks(rows, kind), number)

    def block(table: pa.Table) -> _Block:
        return _Block(table, parts, least_context, least_next)

    def answered(questions: DataFrame, use: Callable[[pa.Table], pa.Table]) -> DataFrame:
        return saved(questions.groupBy("part").applyInArrow(use, f"{_QUESTIONS}, {_SUMS}"))

    def answers_of(counted: DataFrame, level: int) -> DataFrame:
        return counted.where(f"{BLOCK} is not null").select(BLOCK, F.lit(level).alias("level"), "part", "packed")

    counted = answered(ask(blocks, lambda table: block(table).word_questions(), _QUESTIONS), _word_counts(parts))
    tokens, words = (n or 0 for n in counted.agg(F.sum("seen"), F.sum("different")).first())
    answers = answers_of(counted, 0)
    shared: list[tuple[np.ndarray, np.ndarray]] = []

    def run_questions(level: int, shared: list[tuple[np.ndarray, np.ndarray]]) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def questions(table: pa.Table, known: pa.Table) -> pa.Table:
            own = block(table)
            own.learn(known, tokens, words, shared, level)
            return own.run_questions()

        return questions

    for level in range(1, DEPTH + 1):
        judge = _judged(least_context, least_next, divergence, level == DEPTH)
        counted = answered(answer(blocks, answers, run_questions(level, list(shared)), _QUESTIONS), judge)
        answers = answers.unionByName(answers_of(counted, level))
        # At most one for each _SHARE tokens of the corpus.
        retained = (
            counted.where("context is not null").groupBy("context")
            .agg(F.sum("seen").alias("seen"), F.sum("different").alias("different"), F.sum("divergence").alias("divergence"))
            .where((F.col("different") > 0) & (F.col("divergence") >= divergence * F.col("different")))
            .select("context", (F.col("seen") - DISCOUNT * F.col("different")).alias("taken")).collect()
        )
        shared.append((np.array([row.context for row in retained], np.int64).view(np.uint64), np.array([row.taken for row in retained], np.float64)))

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        own = block(table)
        own.learn(known, tokens, words, shared)
        first = np.cumsum(own.sizes) - own.sizes
        sums = {"n_known": own.known.astype(np.int64), "base_score": np.log10(own.base), "score": np.log10(own.chance)}
        return pa.table(
            {"id": own.documents.field("id"), "trained": own.documents.field("trained"), "n_tokens": own.sizes}
            | {name: np.add.reduceat(values[1:], first) for name, values in sums.items()}
        )

    scored = answer(blocks, answers, score, f"id {kind}, trained boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "trained", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's scores by a model of all documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 5 = 1, false)"
    return score_texts(docs, f"not {held_out}").select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
