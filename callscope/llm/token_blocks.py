"""Token ids of a corpus in compressed blocks, written in document order and read back.

The ids of all documents form one long sequence, cut into blocks of a fixed number of ids.  A
block is stored as four byte planes: first the lowest byte of every id, then the second, and so
on.  Bytes of one plane resemble each other (the upper ones are nearly all zero), so each plane
compresses far better than the ids in their usual layout.

A block is one row of a Parquet folder.  Beside its planes it holds the index of what is inside:
its position and the documents with ids in it.  Spark writes the folder, so a task that runs
again replaces its earlier output, and any store that Spark can write to will do.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.common import blocks, read_documents
from callscope.session import new_work_dir

BLOCK_IDS = 1 << 16
ID_BYTES = 4
END_ID = 0
REMEMBERED = 800_000
TOGETHER = 1 << 23  # characters of the texts whose pieces are looked up together

# No token crosses the start of white space, so a text may be cut before its spaces.  Where a
# space is followed by more white space or by nothing, only spaces between words are safe.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
SPACE_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# Nor does one join a letter to a sign after it.  Apostrophes are left out, since they may open a token with letters.
WORD_AND_SIGNS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-\u024f]+)([\n!-&(-/:-@\[-`{-~].*)", re.DOTALL)
LINE_END = re.compile(r"\n(?=\S)")
STOPS = ".,;:!?"
# Byte-level vocabularies write each byte as a sign: printable ones as themselves, others from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
SPACE = chr(BYTE_SIGNS[32])
LATIN = "\u024f"


class PieceIds(dict):
    """Ids of pieces of text as bytes; a piece is given to the tokenizer when first asked for.

    When half of the remembered pieces are new, those that were not used since are forgotten.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Other tokenizers may split or change a plain word first, so they are given every piece whole.
        parts = json.loads(definition)
        splits = parts.get("pre_tokenizer") or {}
        self.plain_words = (splits.get("type"), splits.get("use_regex"), splits.get("add_prefix_space")) == (
            "ByteLevel", True, False) and not (parts.get("normalizer") or parts.get("post_processor")) and all(
            re.fullmatch(r"[^\w\s]\S*", token["content"]) for token in parts.get("added_tokens") or [])
        self.model = self.tokenizer.model

    def encode(self, piece: str) -> list[int]:
        """Ids of one piece; a word of Latin letters only goes straight to the merges."""
        word = piece[1:] if piece[0] == " " else piece
        if self.plain_words and word.isalpha():
            if piece.isascii():
                return [token.id for token in self.model.tokenize(piece.replace(" ", SPACE))]
            if max(word) <= LATIN:
                return [token.id for token in self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_SIGNS))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def __missing__(self, piece: str) -> bytes:
        # No token joins a letter to a stop.
        if piece[-1] in STOPS and piece[-2:-1].isalpha():
            return self[piece[:-1]] + self[piece[-1]]
        found = self.earlier.get(piece)
        if found is None:
            if self.plain_words:
                if parts := WORD_AND_SIGNS.fullmatch(piece):
                    return self[parts[1]] + self[parts[2]]
                # A single line end between other signs is a token of its own.
                if len(parts := LINE_END.split(piece, 1)) == 2 and (not parts[0] or parts[0][-1:].strip()):
                    return (self[parts[0]] if parts[0] else b"") + self["\n"] + self[parts[1]]
            word = piece.rstrip(STOPS)
            if len(word) < len(piece) and word[-1:].isalpha():
                return self[word] + self[piece[len(word):]]
            found = array("I", self.encode(piece)).tobytes()
        if len(self) >= REMEMBERED // 2:
            self.earlier = dict(self)
            self.clear()
        self[piece] = found
        return found

    def of_pieces(self, pieces: pa.ListArray) -> list[bytes]:
        """The joined ids of each list of pieces; all but the first of a list have lost a space before them.

        A piece that stands in several places is looked up once.
        """
        starts = pieces.offsets.to_numpy()
        encoded = pieces.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array([self[" " + piece] for piece in distinct], pa.large_binary()).take(encoded.indices)
        places, joined = np.frombuffer(ids.buffers()[1], np.int64), memoryview(ids.buffers()[2])
        first = [distinct[i] for i in encoded.indices.to_numpy()[starts[:-1]]]
        return [(self[piece] if piece else b"") + joined[lo:hi]
                for piece, lo, hi in zip(first, places[starts[:-1] + 1].tolist(), places[starts[1:]].tolist())]

    def of_texts(self, texts: list[str | None]) -> list[bytes]:
        found, loose, others = [b""] * len(texts), [], []
        for i, text in enumerate(texts):
            if text:
                (loose if LOOSE_SPACE.search(text) else others).append(i)
        if others:
            cut = pa.compute.split_pattern(pa.array([texts[i] for i in others], pa.large_string()), " ")
            for i, ids in zip(others, self.of_pieces(cut)):
                found[i] = ids
        if loose:
            cut = pa.array([SPACE_BETWEEN_WORDS.split(texts[i]) for i in loose], pa.list_(pa.large_string()))
            for i, ids in zip(loose, self.of_pieces(cut)):
                found[i] = ids
        return found

    def of_text(self, text: str | None) -> bytes:
        return self.of_texts([text])[0]


@lru_cache(maxsize=1)
def known_pieces(definition: str) -> PieceIds:
    """The memory of a worker, which outlives its tasks."""
    return PieceIds(definition)


def pack_planes(ids: bytes) -> list[bytes]:
    """Little-endian 32-bit ids as four compressed byte planes, lowest byte first."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES).T
    compressor = zstandard.ZstdCompressor()
    return [compressor.compress(plane.tobytes()) for plane in planes]


def unpack_planes(planes: list[bytes]) -> bytes:
    """The ids that ``pack_planes`` was given."""
    decompressor = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(decompressor.decompress(p), np.uint8) for p in planes], axis=1).tobytes()


def arrow_schema(spark: SparkSession, columns: str) -> pa.Schema:
    return spark.createDataFrame([], columns).toArrow().schema


def block_writer(definition, schema: pa.Schema):
    """Turn the sorted documents of a task into blocks; positions count from the task's first id."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pieces, end_mark = known_pieces(definition.value), END_ID.to_bytes(ID_BYTES, "little")
        part = TaskContext.get().partitionId()
        first, end, waiting, docs = 0, 0, bytearray(), []

        def block(n_bytes: int) -> pa.RecordBatch:
            nonlocal first, docs
            ids = bytes(waiting[:n_bytes])
            del waiting[:n_bytes]
            row = {"part": part, "first": first, "n_ids": n_bytes // ID_BYTES, "planes": pack_planes(ids), "docs": docs}
            first += n_bytes // ID_BYTES
            docs = [d for d in docs if d["start"] + d["n_tokens"] > first]
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            for lo, hi in blocks(texts, TOGETHER):
                for doc_id, text_ids in zip(doc_ids[lo:hi], pieces.of_texts(texts[lo:hi])):
                    ids = text_ids + end_mark
                    # A long text fills several blocks, which all list it.
                    docs.append({"doc_id": doc_id, "start": end, "n_tokens": len(ids) // ID_BYTES})
                    end += len(ids) // ID_BYTES
                    waiting += ids
                    while len(waiting) >= BLOCK_IDS * ID_BYTES:
                        yield block(BLOCK_IDS * ID_BYTES)
        if waiting:
            yield block(len(waiting))

    return write


def write_token_blocks(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write the token ids of all texts to ``path`` in ascending ``doc_id`` order.

    Every document ends with id 0, so a NULL or empty text has that one id.  Documents without an
    id come first, and repeated rows are written each.  Other columns are left out.  An empty
    table gives a folder without blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"part int, first long, n_ids int, planes array<binary>, "
              f"docs array<struct<doc_id: {id_type}, start: long, n_tokens: long>>")
    arrow = arrow_schema(docs.sparkSession, schema)
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(block_writer(definition, arrow), schema).write.parquet(path))


def block_reader(whole: bool, schema: pa.Schema):
    """The ids of each document in a block: of those that lie in it whole, or of the others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                first, last = block["first"], block["first"] + block["n_ids"]
                wanted = [d for d in block["docs"]
                          if whole == (d["start"] >= first and d["start"] + d["n_tokens"] <= last)]
                if not wanted:
                    continue
                ids = unpack_planes(block["planes"])
                yield pa.RecordBatch.from_pylist(
                    [d | {"part": block["part"], "first": first,
                          "ids": ids[max(d["start"] - first, 0) * ID_BYTES:
                                     (d["start"] + d["n_tokens"] - first) * ID_BYTES]} for d in wanted], schema=schema)

    return read


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a written folder: its id, the position of its first id in the whole corpus,
    the number of its ids and the ids themselves as little-endian 32-bit numbers."""
    blocks = spark.read.parquet(path)
    # One row per writing task, so both the running sum and the broadcast stay small.
    lengths = blocks.groupBy("part").agg(F.sum("n_ids").alias("length"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.select("part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))

    id_type = blocks.schema["docs"].dataType.elementType["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, n_tokens long, part int, first long, ids binary"
    arrow = arrow_schema(spark, schema)
    pieces = blocks.mapInArrow(block_reader(False, arrow), schema)
    joined = (pieces.groupBy("part", "start", "doc_id", "n_tokens")
              .agg(F.array_sort(F.collect_list(F.struct("first", "ids"))).alias("pieces"))
              .withColumn("ids", F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))))
    columns = ["part", "doc_id", "start", "n_tokens", "ids"]
    documents = blocks.mapInArrow(block_reader(True, arrow), schema).select(*columns).unionByName(joined.select(*columns))
    return documents.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def document_token_blocks(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back and return position, length and checksum of each.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{new_work_dir(spark, 'token-blocks')}/blocks"
    write_token_blocks(read_documents(spark, folder), tokenizer_file, path)
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
