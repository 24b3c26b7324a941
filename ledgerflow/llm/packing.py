"""Packing tokenised examples into training sequences of bounded size.

A sequence has three limits at once: its tokens, its segments (pieces of examples) and
its loss-bearing tokens. An example goes to the open sequence whose free room has the
largest dot product with the example's needs, so that the three fill up together. An
example that fits nowhere is cut. Each task packs the rows of its own input partition:
nothing is shuffled, and a hot source or a very long text spreads over many sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus_table, text_slices
from ledgerflow.llm.tokenizing import share_tokenizer, text_encoder, tokenizer_file

PIECES = "doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 1024
    loss_tokens: int = 2048


@dataclass
class _Example:
    doc_id: int | None
    ids: np.ndarray
    loss_from: int  # tokens from here on bear loss

    def loss(self, start: int, stop: int) -> int:
        return max(0, stop - max(start, self.loss_from))

    def reach(self, start: int, tokens: int, loss: int) -> int:
        """The furthest end of a piece from ``start`` within so many tokens and loss-bearing tokens."""
        return min(len(self.ids), start + tokens, max(start, self.loss_from) + loss)


class SequencePacker:
    """Places examples one by one; holds at most ``open_sequences`` unfinished sequences."""

    def __init__(self, limits: Limits, first_id: int = 0, open_sequences: int = 16):
        if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
            raise ValueError("every limit of a sequence must be 1 at least")
        self._limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self._free = np.tile(self._limits, (open_sequences, 1))
        self._held: list[list[tuple[_Example, int, int]]] = [[] for _ in range(open_sequences)]
        self._next_id = first_id
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple[_Example, int, int]]) -> None:
        offset = 0
        for example, start, stop in pieces:
            self.rows.append(
                (example.doc_id, start, stop - start, example.ids[start:stop].astype("<u4").tobytes(),
                 example.loss(start, stop), len(example.ids), self._next_id, offset)
            )
            offset += stop - start
        self._next_id += 1

    def _put(self, slot: int, example: _Example, start: int, stop: int) -> None:
        self._held[slot].append((example, start, stop))
        self._free[slot] -= (stop - start, 1, example.loss(start, stop))
        if self._free[slot, :2].min() == 0:
            self._close(slot)

    def _close(self, slot: int) -> None:
        self._emit(self._held[slot])
        self._held[slot], self._free[slot] = [], self._limits

    def add(self, doc_id: int | None, ids: np.ndarray, loss_from: int = 0) -> None:
        example, start = _Example(doc_id, ids, loss_from), 0
        while start < len(ids):
            alone = example.reach(start, self._limits[0], self._limits[2])
            if alone - start == self._limits[0]:
                self._emit([(example, start, alone)])
                start = alone
                continue
            need = np.array([alone - start, 1, example.loss(start, alone)])
            scores = (self._free / self._limits) @ (need / self._limits)
            fits = (self._free >= need).all(axis=1)
            if fits.any():
                slot, stop = int(np.where(fits, scores, -1).argmax()), alone
            else:
                slot = int(scores.argmax())
                stop = example.reach(start, *self._free[slot, [0, 2]])
                if stop == start:  # no room for loss-bearing tokens is left there
                    self._close(slot)
                    continue
            self._put(slot, example, start, stop)
            start = stop

    def finish(self) -> None:
        """Merge the unfinished sequences; what remains at last is cut to lengths that are powers of two."""
        pieces = [piece for held in self._held for piece in held]
        self._held = [[] for _ in self._held]
        left = sum(stop - start for _, start, stop in pieces)
        room, sequence = None, []
        for example, start, stop in pieces:
            while start < stop:
                if room is None:
                    room = self._limits.copy()
                    room[0] = min(room[0], 1 << int(left).bit_length() - 1)
                end = min(stop, example.reach(start, room[0], room[2]))
                if end > start:
                    sequence.append((example, start, end))
                    room -= (end - start, 1, example.loss(start, end))
                    left -= end - start
                if end == start or room[:2].min() == 0:
                    self._emit(sequence)
                    room, sequence = None, []
                start = end
        if sequence:
            self._emit(sequence)


def pack_examples(
    examples: DataFrame, tokenizer: Broadcast, limits: Limits = Limits(), end_id: int = 1, prompt: str | None = None
) -> DataFrame:
    """Tokenise ``doc_id, text`` rows and pack them; one row per piece, with its ids.

    Each text's ids are followed by ``end_id``. ``prompt`` names a column whose text
    comes first and bears no loss; without it every token does. A null or empty text is
    its end id alone; repeated rows and null doc_ids are packed like any other; other
    columns are ignored; an empty table gives no rows.
    """
    definition = tokenizer

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value, spaces_matter=False)
        packer = SequencePacker(limits, first_id=TaskContext.get().partitionId() << 40)
        schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (c.split() for c in PIECES.split(", "))])

        def packed() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

        for batch in text_slices(batches, "text", 2 << 20):
            ids, ends = encoder.encode(batch.column("text"))
            before, prompt_ends = encoder.encode(batch.column("prompt"))
            texts, prompts = np.split(ids, ends)[:-1], np.split(before, prompt_ends)[:-1]
            for doc_id, first, text in zip(batch.column("doc_id").to_pylist(), prompts, texts, strict=True):
                packer.add(doc_id, np.concatenate([first, text, [end_id]]).astype(np.uint32), len(first))
            yield packed()
        packer.finish()
        yield packed()

    before = F.col(prompt) if prompt else F.lit(None)
    return examples.select("doc_id", "text", before.cast("string").alias("prompt")).mapInArrow(pack, PIECES)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack whole documents for training with production limits; each piece comes with its ids."""
    return pack_examples(documents, share_tokenizer(documents.sparkSession, tokenizer_file("word_bpe_49k.json")))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a folder of tables as pieces of packed sequences; ids are summarised by their CRC-32."""
    return packed_pieces(read_corpus_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )
