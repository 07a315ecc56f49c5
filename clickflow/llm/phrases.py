"""Collocations of a corpus, counted in a dictionary of its distinct passages (prefix-free parsing).

Texts are cut wherever the next few words hash to a chosen remainder, so the same passage is cut alike in
every document. Each chunk overlaps the next one by those words. Equal chunks are merged into one with the
number of times it occurs, and phrases are counted inside distinct chunks, weighted by that number. A phrase
belongs to the chunk in which it starts before the overlap, so each occurrence counts once.

Distinct chunks lie in blocks of a few megabytes. A block asks the whole corpus which of its word pairs are
frequent; longer phrases are only counted where all of their pairs are, as no others can be frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.blocks import BLOCK, answer, ask, block_number
from clickflow.llm.components import saved
from clickflow.llm.words import mix, run_hashes, text_blocks, word_hashes

MOST_WORDS = 5
LEAST_COUNT = 100
TOP_PHRASES = 2000
UNKNOWN_LANG = "und"
#: Words that neighbouring chunks share, enough for a phrase that starts in one to end there.
_OVERLAP = MOST_WORDS - 1
#: One word in so many starts a chunk.
_CHUNK_WORDS = 64
_PARSED_BYTES = 16 << 20
_BLOCK_BYTES = 12 << 20

_BREAK, _SPACE = 0x0A, 0x20
#: Lower case, tabs as spaces, and every character that ends a piece as a line feed.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[0x09] = _SPACE
_PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK


class _Tokens:
    """Words and breaks of the rows of a plain text, with hashes and each row's bounds in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = data == _BREAK
        inside = ~breaks & (data != _SPACE)
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]
        first, last = offsets[:-1][filled], offsets[1:][filled] - 1
        begins[first] = inside[first]
        ends[last] = inside[last]
        self.starts = np.flatnonzero(begins | breaks)
        self.ends = np.flatnonzero(ends | breaks) + 1
        self.hashes = word_hashes(data, self.starts, self.ends)
        self.is_word = ~breaks[self.starts]
        self.bounds = np.searchsorted(self.starts, offsets)


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes at which each chunk begins and ends, and its row. Each row must end with _OVERLAP breaks."""
    tokens = _Tokens(data, offsets)
    row_ends = tokens.bounds[1:] - _OVERLAP
    cuts = np.flatnonzero(run_hashes(tokens.hashes, _OVERLAP) % np.uint64(_CHUNK_WORDS) == 0)
    rows = np.searchsorted(tokens.bounds, cuts, "right") - 1
    cuts = np.union1d(cuts[cuts < row_ends[rows]], tokens.bounds[:-1][row_ends > tokens.bounds[:-1]])
    rows = np.searchsorted(tokens.bounds, cuts, "right") - 1
    upto = np.minimum(np.append(cuts[1:], len(tokens.starts)), row_ends[rows]) + _OVERLAP
    return tokens.starts[cuts], tokens.ends[upto - 1], rows


def chunk_counts(docs: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    """(lang, chunk, weight): the chunks of all texts, merged as far as they stand in the same few megabytes."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text_column, _PARSED_BYTES):
                data = np.insert(_PLAIN[data], np.repeat(offsets[1:], _OVERLAP), _BREAK)
                begins, ends, owners = _chunks(data, offsets + _OVERLAP * np.arange(len(offsets)))
                langs, text = rows.column(lang_column).to_pylist(), data.tobytes()
                found = Counter((langs[row], text[a:b]) for a, b, row in zip(begins.tolist(), ends.tolist(), owners.tolist(), strict=True))
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([k[0] for k in found], pa.string()), "chunk": pa.array([k[1] for k in found], pa.binary()), "weight": pa.array(found.values(), pa.int64())}
                )

    return docs.mapInArrow(parsed, "lang string, chunk binary, weight long")


class _Dictionary:
    """The distinct chunks of a block, with what each position in them counts for."""

    def __init__(self, block: pa.Table):
        merged = block.group_by(["lang", "chunk"]).aggregate([("weight", "sum")]).combine_chunks()
        chunks = merged["chunk"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(chunks.buffers()[1], np.int64)[chunks.offset : chunks.offset + len(chunks) + 1]
        data = np.frombuffer(chunks.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        self.text, self.tokens = data.tobytes(), _Tokens(data, offsets - offsets[0])
        sizes = np.diff(self.tokens.bounds)
        self.chunk = np.repeat(np.arange(len(sizes)), sizes)
        self.weights = merged["weight_sum"].to_numpy()[self.chunk]
        self.weights[np.arange(len(self.chunk)) >= (self.tokens.bounds[1:] - _OVERLAP)[self.chunk]] = 0
        langs = merged["lang"].combine_chunks().dictionary_encode()
        self.langs, self.lang_of = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        self.lang_hashes = np.array([xxhash.xxh64_intdigest(lang) for lang in self.langs], np.uint64)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of so many tokens and their language, and which of them are phrases of one chunk."""
        keys = run_hashes(self.tokens.hashes, length)
        n = len(keys)
        valid = np.logical_and.reduce([self.tokens.is_word[k : k + n] for k in range(length)]) & (self.chunk[:n] == self.chunk[length - 1 :])
        return mix(keys ^ self.lang_hashes[self.lang_of[self.chunk[:n]]]), valid


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, where each is found, and the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])
    return ordered[first], order[first], np.add.reduceat(weights[order], first) if len(keys) else weights


def _pair_counts(block: pa.Table) -> pa.Table:
    own = _Dictionary(block)
    keys, valid = own.runs(2)
    # Pairs inside the overlap count elsewhere, but this block must know of them too.
    keys, _, counts = _summed(keys[valid], own.weights[: len(keys)][valid])
    return pa.table({BLOCK: pa.array(np.full(len(keys), block[BLOCK][0].as_py(), np.int32)), "pair": keys.view(np.int64), "count": counts})


def _phrase_counts(block: pa.Table, frequent: pa.Table) -> pa.Table:
    langs, phrases, counts = [], [], []
    if block.num_rows:
        own = _Dictionary(block)
        pairs, _ = own.runs(2)
        frequent_pair = np.isin(pairs, frequent["pair"].to_numpy().view(np.uint64))
        starts, ends = own.tokens.starts.tolist(), own.tokens.ends.tolist()
        for length in range(1, MOST_WORDS + 1):
            keys, valid = own.runs(length)
            for k in range(length - 1):
                valid &= frequent_pair[k : k + len(keys)]
            valid &= own.weights[: len(keys)] > 0
            at = np.flatnonzero(valid)
            _, first, sums = _summed(keys[at], own.weights[at])
            at = at[first]
            lang = own.lang_of[own.chunk[at]]
            langs += [own.langs[k] for k in lang.tolist()]
            phrases += [b" ".join([own.text[starts[i] : ends[i]] for i in range(a, a + length)]) for a in at.tolist()]
            counts += sums.tolist()
            if length == 1:
                # The empty phrase stands for all words of the language.
                totals = np.zeros(len(own.langs), np.int64)
                np.add.at(totals, lang, sums)
                langs += own.langs
                phrases += [b""] * len(own.langs)
                counts += totals.tolist()
    return pa.table({"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "count": pa.array(counts, pa.int64())})


def frequent_phrases(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, count) of every phrase of 1 to 5 words that occurs at least `least_count` times in a language.

    The empty phrase has the number of all words. Words are runs between spaces and tabs, without ASCII
    case; phrases don't reach across `. , ; : ! ?` or a line end. Null texts are empty, rows without a
    language belong to `und`. Counts are exact; only the search for frequent pairs works on hashes.
    """
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column), F.lit(UNKNOWN_LANG)).alias("lang"))
    blocks = block_number(texts, "text", _BLOCK_BYTES)
    chunks = chunk_counts(texts, "text", "lang").withColumn(BLOCK, F.pmod(F.xxhash64("lang", "chunk"), F.lit(blocks)).cast("int"))
    pairs = ask(chunks, _pair_counts, f"{BLOCK} int, pair long, count long")
    everywhere = F.sum("count").over(Window.partitionBy("pair"))
    frequent = pairs.withColumn("count", everywhere).where(F.col("count") >= least_count).select(BLOCK, "pair")
    counts = answer(chunks, frequent, _phrase_counts, "lang string, phrase string, count long")
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count)


def collocations(phrases: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """The phrases whose words stand together far more often than by chance, best first in each language.

    Takes what `frequent_phrases` returns. A phrase of `a` occurrences scores `floor(1000 a n / (l r))` for
    its weakest cut into two parts with `l` and `r` occurrences among `n` words. Phrases that occur only
    inside one longer phrase are left out. Ties go to the more frequent phrase, then to byte order.
    """
    words = phrases.withColumn("words", F.split("phrase", " "))
    several = words.where(F.size("words") > 1)
    part = phrases.where(F.col("phrase") != "")
    longer = several.where(F.size("words") > 2).select(
        "lang", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), F.col("count").alias("around")
    )
    contained = longer.groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("around").alias("around"))
    cuts = several.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.expr("slice(words, 1, cut)"), " ").alias("left"), F.array_join(F.expr("slice(words, cut + 1, size(words))"), " ").alias("right")
    )
    exact = "decimal(18,0)"
    scored = (
        cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
        .join(part.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
        .join(phrases.where("phrase = ''").select("lang", F.col("count").alias("n")), "lang")
        .withColumn("score", F.expr(f"(1000 * (cast(a as {exact}) * cast(n as {exact}))) div (cast(l as {exact}) * cast(r as {exact}))"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )
    whole = scored.join(contained, ["lang", "phrase"], "left").where("around is null or around < a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return whole.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(saved(frequent_phrases(spark.read.parquet(f"{folder}/documents.parquet"))))
