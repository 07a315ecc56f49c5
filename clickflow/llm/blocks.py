"""Documents dealt into blocks that ask the whole corpus about their own keys.

A block is a few megabytes of documents with neighbouring hashes of their ids. It sends each of its
distinct keys once, so a key that stands in a third of all documents costs one row per block, never
one per document, and the answers go back to the block.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "block__"


def in_blocks(docs: DataFrame, id_column: str, per_partition: int = 4) -> DataFrame:
    """The documents with their block; there are `per_partition` blocks for each shuffle partition."""
    blocks = per_partition * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(id_column), F.lit(blocks)).cast("int"))


def block_number(docs: DataFrame, text_column: str, block_bytes: int) -> int:
    """How many blocks of about block_bytes of text the documents fill."""
    return 1 + (docs.agg(F.sum(F.octet_length(text_column).cast("long"))).first()[0] or 0) // block_bytes


def ask(blocks: DataFrame, questions: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What `questions` returns for each block."""
    return blocks.groupBy(BLOCK).applyInArrow(questions, schema)


def answer(blocks: DataFrame, answers: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """What `use` returns for each block and the answers to it, which may be none."""
    return blocks.groupBy(BLOCK).cogroup(answers.groupBy(BLOCK)).applyInArrow(use, schema)
