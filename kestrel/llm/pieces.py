"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

Each distinct word of a stretch of texts becomes a lattice once: its substrings that are pieces, looked up in the
piece table. Folding the lattice by the pieces' merge order gives the same ids as the vocabulary's own tokenizer.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.storage import read_table
from kestrel.llm.textscan import Chunk, text_chunks

_SPACE = "▁"
_CACHED_WORDS = 300_000
# Bytes of text whose distinct words are encoded together.
_STRETCH = 4 << 20


class PieceTable:
    """The pieces of a byte-pair vocabulary with byte fallback, read from its model file."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = [0] * 256
        self.bytes = [b""] * len(ids)
        self.ids: dict[str, int] = {}
        self.order: dict[str, float] = {}
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.ids[piece] = i
                self.order[piece] = -model.get_score(i)
                self.bytes[i] = piece.replace(_SPACE, " ").encode()

    def encode_word(self, word: str) -> list[int]:
        """Join neighbouring pieces, the earliest in merge order first and from the left, until none can be."""
        if word in self.ids and len(word) == 1:
            return [self.ids[word]]
        order = self.order
        ends = list(range(1, len(word) + 1))  # end of the piece that starts at each place, 0 once it is joined
        before = list(range(-1, len(word) - 1))
        # The lattice's edges between neighbours: (merge order, start, middle, end).
        edges = [(order[word[i : i + 2]], i, i + 1, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in order]
        heapq.heapify(edges)
        while edges:
            _, start, middle, end = heapq.heappop(edges)
            if ends[start] != middle or middle >= len(word) or ends[middle] != end:
                continue  # one of the two was joined with another piece meanwhile
            ends[start], ends[middle] = end, 0
            if end < len(word):
                before[end] = start
                rank = order.get(word[start : ends[end]])
                if rank is not None:
                    heapq.heappush(edges, (rank, start, end, ends[end]))
            left = before[start]
            if left >= 0:
                rank = order.get(word[left:end])
                if rank is not None:
                    heapq.heappush(edges, (rank, left, start, end))
        out: list[int] = []
        start = 0
        while start < len(word):
            piece = word[start : ends[start]]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.byte_ids[b] for b in piece.encode()]
            start = ends[start]
        return out


# One table and one store of encoded words for all tasks of a Python worker.
@lru_cache(maxsize=2)
def _worker_table(model_file: str) -> tuple[PieceTable, dict[str, list[int]]]:
    return PieceTable(model_file), {}


def _words(chunk: Chunk) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of some texts, each with the spaces before it, and the number of words before each text.

    No piece has a space after another character, so words are encoded apart. Every text begins with a space.
    """
    space = chunk.data == ord(" ")
    begins = space & ~np.concatenate([[False], space[:-1]])
    begins[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(chunk.data))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(chunk.data))
    return words.dictionary_encode(), np.searchsorted(starts, chunk.bounds)


def _encode_words(table: PieceTable, known: dict[str, list[int]], words: list[str]) -> pa.Array:
    """The ids of each word; ``known`` remembers words for later stretches."""
    found = []
    for word in words:
        ids = known.get(word)
        if ids is None:
            ids = table.encode_word(word.replace(" ", _SPACE))
            if len(word) < 40:
                if len(known) >= _CACHED_WORDS:
                    known.clear()
                known[word] = ids
        found.append(ids)
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(found), np.int32, ends[-1])))


def _encode_rows(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    table, known = _worker_table(model_file)
    space, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    for batch in batches:
        for stretch in text_chunks(batch.column("text"), _STRETCH):
            # Only the texts of one stretch are copied at a time.
            part = batch.slice(stretch.first_row, len(stretch.bounds) - 1)
            texts = pc.replace_substring(part.column("text").cast(pa.large_string()).fill_null(""), _SPACE, " ")
            texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
            for chunk in text_chunks(texts, max(1, texts.nbytes)):
                words, bounds = _words(chunk)
                ids = _encode_words(table, known, words.dictionary.to_pylist()).take(words.indices)
                ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])[bounds]
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.flatten())
                yield pa.RecordBatch.from_arrays([part.column("row").slice(chunk.first_row, len(pieces)), pieces], names=["row", "pieces"])


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``row`` (each row of ``docs`` as a struct) and ``pieces``, the ids of its whole text.

    The ids equal those of the vocabulary's own tokenizer without start and end marks; characters that are no
    piece become their bytes. A null or empty text has no pieces. ``model_file`` must exist on every executor.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    schema = T.StructType([rows.schema["row"], T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(partial(_encode_rows, model_file=model_file), schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded`` (replacing one of that name): the text that its ``pieces`` stand for.

    Restores every text exactly, except that the mark U+2581 comes back as a space.
    """

    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(_worker_table(model_file)[0].bytes, pa.large_binary())
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                lists = part.column("pieces")
                # The bytes of the looked-up pieces lie end to end, so each text is one slice of them.
                _, offsets, data = pieces.take(lists.flatten()).buffers()
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
                cuts = np.frombuffer(offsets, dtype=np.int64)[ends].tolist() if ends[-1] else [0] * len(ends)
                whole = memoryview(data) if data is not None else b""
                # The first byte is the space that encoding puts before a text.
                texts = [str(whole[low + 1 : high], "utf-8", "replace") for low, high in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def default_model_file() -> str:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its pieces, their number, and a digest of the text they decode to."""
    model_file = default_model_file()
    encoded = encode_pieces(read_table(spark, tables_dir, "documents", "doc_id", "text"), model_file)
    decoded = decode_pieces(encoded.select("row.doc_id", "pieces"), model_file)
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", F.sha2("decoded", 256).alias("decoded_sha256"))
