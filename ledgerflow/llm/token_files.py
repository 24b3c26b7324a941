"""Token-id files compressed by a grammar of frequent id pairs.

Documents lie in the files in ascending doc_id order, cut into blocks of consecutive
documents. In each block, frequent neighbouring pairs of ids are replaced by new symbols,
again and again; no pair crosses the end of a document. A block stores its rules and the
number of ids each new symbol stands for, so that any range of a document's ids can be
read without expanding what lies before it. The files are Parquet, one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerflow.llm.tables import read_corpus_table, text_slices
from ledgerflow.llm.tokenizing import share_tokenizer, text_encoder, tokenizer_file
from ledgerflow.session import shared_output_dir

#: Ids of a block after which it ends with the document at hand.
BLOCK_IDS = 1 << 20

#: A pair must occur this often in a block to become a rule: a rule takes 8 bytes, an occurrence saves 2.
LEAST_PAIRS = 64

#: part, start: where the block lies; doc_ids, symbols_per_doc: its documents; first_symbol: the
#: first new symbol; rules: left and right symbol of each; rule_ids: ids each rule expands to.
BLOCKS = (
    "part int, start long, n_ids long, doc_ids array<long>, symbols_per_doc array<long>, "
    "first_symbol int, rules binary, rule_ids binary, symbols binary"
)


def _spread(pairs: np.ndarray) -> np.ndarray:
    """16 bits that mix both symbols of a pair."""
    return (pairs ^ pairs >> 11 ^ pairs >> 32 if pairs.dtype.itemsize == 8 else pairs ^ pairs >> 13) & 0xFFFF


def compress_pairs(ids: np.ndarray, ends: np.ndarray, first_symbol: int, least: int = LEAST_PAIRS):
    """Replace frequent pairs until none is left or 16-bit symbols run out.

    Returns the symbols, where each document ends among them, and the rules' pairs.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols) + 1, bool)
    last[ends] = True  # shifted by one: a document's last symbol is the one before its end
    last = last[1:]
    rules = np.empty((0, 2), np.uint32)
    changed = np.ones(len(symbols), bool)  # an old pair that was frequent is gone, so later rounds count those with a new symbol
    while len(symbols) > 1:
        keys = (symbols[:-1].astype(np.uint64) << 32 | symbols[1:]) if first_symbol > 1 << 16 else (symbols[:-1] << 16 | symbols[1:])
        pairs, counts = np.unique(keys[~last[:-1] & (changed[:-1] | changed[1:])], return_counts=True)
        room = max(0, (1 << 16) - first_symbol - len(rules)) if first_symbol <= 1 << 16 else len(pairs)
        frequent = np.flatnonzero(counts >= least)
        frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[:room]])
        if not len(frequent):
            break
        pairs = pairs[frequent]
        # A small table of mixed bits rules most positions out before the exact search.
        listed = np.zeros(1 << 16, bool)
        listed[_spread(pairs)] = True
        maybe = np.flatnonzero(listed[_spread(keys)] & ~last[:-1])
        found = np.minimum(np.searchsorted(pairs, keys[maybe]), len(pairs) - 1)
        exact = pairs[found] == keys[maybe]
        hit, place = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        hit[maybe[exact]], place[maybe[exact]] = True, found[exact]
        # Of pairs that overlap, every other one is replaced, from the left.
        at = np.arange(len(hit))
        run = np.maximum.accumulate(np.where(hit, -1, at))
        hit &= (at - run) % 2 == 1
        replaced = np.flatnonzero(hit)
        symbols[replaced] = first_symbol + len(rules) + place[replaced]
        last[replaced] = last[replaced + 1]
        keep = np.ones(len(symbols), bool)
        keep[replaced + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[replaced] = True
        symbols, last, changed = symbols[keep], last[keep], changed[keep]
        shift = 32 if first_symbol > 1 << 16 else 16
        rules = np.concatenate([rules, np.stack([pairs >> shift, pairs & (1 << shift) - 1], 1).astype(np.uint32)])
    return symbols, np.flatnonzero(last) + 1, rules


def rule_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule's symbol stands for; a rule only uses symbols older than itself."""
    lengths = np.zeros(len(rules), np.int64)
    while (todo := lengths == 0).any():
        parts = np.where(rules < first_symbol, 1, lengths[np.maximum(rules.astype(np.int64) - first_symbol, 0)])
        ready = todo & (parts > 0).all(axis=1)
        lengths[ready] = parts[ready].sum(axis=1)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while (new := symbols >= first_symbol).any():
        at = np.arange(len(symbols)) + np.cumsum(new) - new
        pairs = rules[symbols[new] - first_symbol]
        wider = np.empty(len(symbols) + int(new.sum()), np.uint32)
        wider[at] = symbols
        wider[at[new]], wider[at[new] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols


def read_range(block: dict, doc: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block's ``doc``-th document, expanding only the symbols that hold them."""
    first, rules, symbols, lengths = _parts(block)
    begin = sum(block["symbols_per_doc"][:doc])
    own = symbols[begin : begin + block["symbols_per_doc"][doc]]
    sizes = np.where(own < first, 1, np.append(lengths, 1)[np.where(own < first, len(lengths), own.astype(np.int64) - first)])
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    return expand(own[low:high], rules, first)[start - skipped : max(start, stop) - skipped]


def _parts(block: dict) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    first = block["first_symbol"]
    width = "<u2" if first <= 1 << 16 else "<u4"
    rules = np.frombuffer(block["rules"], width).astype(np.uint32).reshape(-1, 2)
    return first, rules, np.frombuffer(block["symbols"], width).astype(np.uint32), np.frombuffer(block["rule_ids"], "<u4").astype(np.int64)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def write_token_files(documents: DataFrame, tokenizer: Broadcast, path: str, vocabulary: int, end_id: int = 0) -> None:
    """Tokenise ``doc_id, text`` rows and write them below ``path`` in ascending doc_id order.

    ``vocabulary`` is the number of the tokenizer's ids. A null or empty text is its end
    id alone; rows without doc_id come first; rows that share a doc_id lie side by side.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = text_encoder(tokenizer.value, spaces_matter=True), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(text) for text in texts])
            symbols, symbol_ends, rules = compress_pairs(np.concatenate(texts), ends, vocabulary)
            width = "<u2" if vocabulary <= 1 << 16 else "<u4"
            row = {
                "part": part, "start": start, "n_ids": size, "doc_ids": doc_ids, "first_symbol": vocabulary,
                "symbols_per_doc": np.diff(symbol_ends, prepend=0).tolist(), "rules": rules.astype(width).tobytes(),
                "rule_ids": rule_lengths(rules, vocabulary).astype("<u4").tobytes(), "symbols": symbols.astype(width).tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], _arrow_schema(BLOCKS))

        for batch in text_slices(batches, "text", 2 << 20):
            ids, ends = encoder.encode(batch.column("text"))
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), np.split(ids, ends)[:-1], strict=True):
                doc_ids.append(doc_id)
                texts.append(np.append(text, np.uint32(end_id)))
                size += len(text) + 1
                if size >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, texts, size = start + size, [], [], 0
        if texts:
            yield block()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids (little-endian unsigned 32-bit) and how many ids all documents before it have."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                first, rules, symbols, _ = _parts(block)
                start = block["start"] + block["before"]
                doc_ids, ids = [], []
                starts = []
                for doc_id, own in zip(block["doc_ids"], np.split(symbols, np.cumsum(block["symbols_per_doc"]))[:-1], strict=True):
                    ids.append(expand(own, rules, first).astype("<u4").tobytes())
                    doc_ids.append(doc_id)
                    starts.append(start)
                    start += len(ids[-1]) // 4
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    schema = T.StructType.fromDDL(BLOCKS)
    blocks = spark.read.schema(schema).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    # One row per file that was written: as many as the writing job had tasks, whatever the corpus.
    return blocks.join(F.broadcast(before), "part").mapInArrow(decode, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files and read them back: place, length and CRC-32 of each."""
    path = shared_output_dir(spark, "token-files")
    tokenizer = share_tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    write_token_files(read_corpus_table(spark, root, "documents"), tokenizer, path, vocabulary=50_257)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
