"""Token-id files compressed by a grammar, with random access to every document.

Documents are dealt to files by ranges of their id.  Each row of a file is one
block of neighbouring documents: their ids as one sequence in which frequent
neighbouring pairs were replaced by new symbols, again and again, with the
replacement rules and the expanded length of every new symbol.  The lengths
tell where any token lies without expanding what comes before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.pieces import PieceMemory
from reelrank.llm.workers import once_per_worker

#: Token ids gathered before a block is closed.
BLOCK_IDS = 1 << 19
#: Passes of pair replacement over a block, and new symbols made in one pass.
PASSES = 4
RULES_PER_PASS = 2048
#: A pair must occur this often in a block to get a symbol.
LEAST_USES = 16

#: The character that stands for a space in byte-level vocabularies.
SPACE = "\u0120"

BLOCK_SCHEMA = (
    "part int, first_token long, n_tokens long, first_doc_id long, last_doc_id long, doc_ids binary, doc_tokens binary, "
    "vocabulary_size int, rules binary, rule_tokens binary, symbol_bytes int, symbols binary"
)


class Grammar(NamedTuple):
    """A sequence over ids below ``size`` and new symbols from ``size`` on; rule i makes symbol size + i."""

    size: int
    rules: np.ndarray  # (n, 2), each pair made of ids and earlier symbols
    lengths: np.ndarray  # tokens that each new symbol stands for
    symbols: np.ndarray


def compress(ids: np.ndarray, size: int) -> Grammar:
    """Replace frequent neighbouring pairs by new symbols, pass after pass.

    One pass names all frequent pairs of the sequence at once; where chosen
    pairs overlap, the one further left is replaced.
    """
    symbols = ids.astype(np.uint32)
    rules = np.empty((0, 2), np.uint32)
    spans = np.ones(size, np.int64)
    # Pairs are compared as one number, as narrow as the symbols allow.
    wide, bits = (np.uint32, 16) if size + PASSES * RULES_PER_PASS <= 1 << 16 else (np.uint64, 32)
    for _ in range(PASSES):
        pairs = symbols[:-1].astype(wide) << wide(bits) | symbols[1:].astype(wide)
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, np.int64)
        uses = np.diff(np.r_[starts, len(ordered)])
        often = np.flatnonzero(uses >= LEAST_USES)
        if not len(often):
            break
        chosen = np.sort(ordered[starts[often[np.argsort(-uses[often], kind="stable")[:RULES_PER_PASS]]]])
        new = np.stack([chosen >> wide(bits), chosen & wide((1 << bits) - 1)], axis=1).astype(np.uint32)
        opens, closes = np.zeros((2, size + len(rules)), bool)
        opens[new[:, 0]] = closes[new[:, 1]] = True
        hits = np.flatnonzero(opens[symbols[:-1]] & closes[symbols[1:]])
        rule = np.minimum(np.searchsorted(chosen, pairs[hits]), len(chosen) - 1)
        found = chosen[rule] == pairs[hits]
        hits, rule = hits[found], rule[found]
        run_starts = np.flatnonzero(np.r_[True, np.diff(hits) > 1])
        in_run = np.arange(len(hits)) - np.repeat(run_starts, np.diff(np.r_[run_starts, len(hits)]))
        hits, rule = hits[in_run % 2 == 0], rule[in_run % 2 == 0]
        symbols[hits] = (size + len(rules) + rule).astype(np.uint32)
        symbols = np.delete(symbols, hits + 1)
        rules = np.concatenate([rules, new])
        spans = np.r_[spans, spans[new].sum(axis=1)]
    return Grammar(size, rules, spans[size:], symbols)


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from position ``start`` to ``stop``, expanding only the symbols that cover them."""
    spans = np.ones(len(grammar.symbols), np.int64)
    made = grammar.symbols >= grammar.size
    spans[made] = grammar.lengths[grammar.symbols[made] - grammar.size]
    ends = np.cumsum(spans)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    symbols = grammar.symbols[first : last + 1] if stop > start else grammar.symbols[:0]
    before = int(ends[first] - spans[first]) if len(symbols) else 0
    while (made := symbols >= grammar.size).any():
        places = np.cumsum(made + 1) - made - 1
        wider = np.empty(len(symbols) + int(made.sum()), np.uint32)
        wider[places] = symbols
        pairs = grammar.rules[symbols[made] - grammar.size]
        wider[places[made]], wider[places[made] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols[start - before : stop - before]


def _tokenizer(path: str) -> tuple[PieceMemory, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    size = tokenizer.get_vocab_size(with_added_tokens=True)
    opens = np.array([tokenizer.id_to_token(i).startswith(SPACE) for i in range(size)])

    def encode(pieces: list[str]) -> list[bytes]:
        ids = np.array(tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        raw = ids.tobytes()
        if len(pieces) == 1:
            return [raw]
        # Each piece has one space, at its start, so the tokens that open with one tell the pieces apart.
        starts = (4 * np.flatnonzero(opens[ids])).tolist()
        return [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)], strict=True)]

    return PieceMemory(encode), size


def _block(part: int, first: int, documents: list[tuple[int, bytes]], size: int) -> dict:
    ids = np.frombuffer(b"".join(x for _, x in documents), np.uint32)
    grammar = compress(ids, size)
    width = 2 if size + len(grammar.rules) <= 1 << 16 else 4
    return {
        "part": part,
        "first_token": first,
        "n_tokens": len(ids),
        "first_doc_id": documents[0][0],
        "last_doc_id": documents[-1][0],
        "doc_ids": np.array([d for d, _ in documents], "<i8").tobytes(),
        "doc_tokens": np.array([len(x) // 4 for _, x in documents], "<i8").tobytes(),
        "vocabulary_size": size,
        "rules": grammar.rules.astype("<u4").tobytes(),
        "rule_tokens": grammar.lengths.astype("<i8").tobytes(),
        "symbol_bytes": width,
        "symbols": grammar.symbols.astype(f"<u{width}").tobytes(),
    }


def _grammar(block: dict) -> Grammar:
    return Grammar(
        block["vocabulary_size"],
        np.frombuffer(block["rules"], "<u4").reshape(-1, 2),
        np.frombuffer(block["rule_tokens"], "<i8"),
        np.frombuffer(block["symbols"], f"<u{block['symbol_bytes']}"),
    )


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole text, close it with ``end_id`` and write all ids in ascending doc_id order to ``path``.

    Takes doc_id and text and ignores other columns.  A null text is written
    as empty, documents that share an id are all kept, and rows without a
    doc_id have no place in the order and are left out.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory, size = once_per_worker(_tokenizer, vocabulary)
        size = max(size, end_id + 1)
        part, end = TaskContext.get().partitionId(), np.array([end_id], np.uint32).tobytes()
        first = held = 0
        documents: list[tuple[int, bytes]] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = b"".join([*memory.values(text), end])
                documents.append((doc_id, ids))
                held += len(ids) // 4
                if held >= BLOCK_IDS:
                    yield pd.DataFrame([_block(part, first, documents, size)])
                    first, held, documents = first + held, 0, []
        if documents:
            yield pd.DataFrame([_block(part, first, documents, size)])

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, read back from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is of
    the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written partition, so the running sum and the broadcast are small.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.coalesce(F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", before.alias("part_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                ids = expand(_grammar(block)).astype("<u4")
                lengths = np.frombuffer(block["doc_tokens"], "<i8")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(block["doc_ids"], "<i8"),
                    "start": block["part_start"] + block["first_token"] + ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": np.array(sums, np.int64),
                })

    blocks = files.join(F.broadcast(offsets), "part")
    return blocks.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, its end id included; None if the files lack it."""
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    for block in files.where(F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))).toLocalIterator():
        found = np.flatnonzero(np.frombuffer(block["doc_ids"], "<i8") == doc_id)
        if len(found):
            ends = np.cumsum(np.frombuffer(block["doc_tokens"], "<i8"))
            at = int(found[0])
            return expand(_grammar(block.asDict()), int(ends[at - 1]) if at else 0, int(ends[at])).tolist()
    return None
