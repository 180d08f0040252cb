"""Encoding texts as SentencePiece identifiers, and decoding them, through tables.

No piece of a suitable vocabulary holds a white-space marker after another letter, so a
text can be cut before each run of markers.  Every batch of texts puts its distinct
marked words in a table, the words that are new there are segmented once, and the
table's identifiers are joined back by the words' positions.  Decoding looks the pieces
up by identifier in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planar.llm.memo import keep
from planar.session import ship_package

MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")


class PieceTables:
    """Identifiers by marked word, and pieces by identifier, of one vocabulary.

    The words' table starts anew once it takes more than ``limit`` bytes.
    """

    def __init__(self, model: bytes, limit: int = 100_000_000):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or p.is_unknown(p.piece_to_id(MARKER)):
            raise ValueError("the vocabulary has pieces that cross white space, or none for white space")
        if p.decode(p.encode(" a  b ")) != " a  b ":
            raise ValueError("the vocabulary does not keep white space as it is")
        self.limit, self.size, self.words = limit, 0, {}
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (p.bos_id(), p.eos_id()))
        self.pieces = pa.array(map(self.piece_bytes, range(len(pieces)), pieces), pa.large_binary())

    def piece_bytes(self, i: int, piece: str) -> bytes:
        if self.processor.is_control(i):
            return b""
        if self.processor.is_unknown(i) or piece == "<0x20>":
            return b"\xff"  # forms no letter: encoding gives neither, so the library decodes such texts
        if self.processor.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(MARKER, " ").encode()

    def marked_words(self, text: str | None) -> list[str]:
        """The text's words without their first marker; further markers stay in front."""
        if not text:
            return []
        text = text.replace(MARKER, " ")
        if "  " not in text and text[0] != " ":
            return text.split(" ")
        return [word[1:] for word in MARKED_WORD.findall(f" {text}")]

    def add(self, words: set[str]) -> None:
        """Segment the words that the table lacks."""
        if self.size > self.limit:
            self.size, self.words = 0, {}
        new = list(words - self.words.keys())
        for word, ids in zip(new, self.processor.encode(new, num_threads=1)):
            ids = ids if word else [self.processor.piece_to_id(MARKER)]
            self.words[word] = packed = np.array(ids, "<u4").tobytes()
            self.size += 150 + len(word) + len(packed)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Identifiers of whole texts, begin and end included, as unsigned 32-bit integers."""
        words = [self.marked_words(text) for text in texts]
        self.add(set().union(*words))
        return [b"".join((self.begin, *map(self.words.__getitem__, text), self.end)) for text in words]

    def decode(self, texts: list[bytes | None]) -> list[str | None]:
        """The texts that lists of identifiers stand for; bytes that form no letter are replaced."""
        ids = np.frombuffer(b"".join(t or b"" for t in texts), "<u4")
        joined = self.pieces.take(pa.array(ids))
        starts = np.frombuffer(joined.buffers()[1], np.int64, len(ids) + 1)
        letters = memoryview(joined.buffers()[2] or b"")
        decoded, at = [], 0
        for text in texts:
            first, at = at, at + len(text or b"") // 4
            part = bytes(letters[starts[first] : starts[at]])
            try:
                decoded.append(None if text is None else part.decode().removeprefix(" "))
            except UnicodeDecodeError:
                decoded.append(self.processor.decode(ids[first:at].tolist()))
        return decoded


def _mapped(rows: DataFrame, vocabulary: str, method: str, source: str, target: str, kind: pa.DataType) -> DataFrame:
    """``rows`` with the column ``source`` replaced by ``target``, which a method of the tables makes of it."""
    spark = rows.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = getattr(keep(PieceTables, model.value), method)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                values = pa.array(make(part.column(source).to_pylist()), kind)
                yield pa.RecordBatch.from_arrays([part.column("key"), values], ["key", target])

    key = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(mapped, f"key {key}, {target} {'string' if kind == pa.string() else 'binary'}")


def encode(texts: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of every row's whole text: unsigned 32-bit little-endian integers, in one binary.

    ``vocabulary`` is the model file's path on the machine that plans the query; its contents
    travel with the tasks.  Every text has the begin and end identifiers; a null or empty one
    has nothing else.  Rows stay as they are, repeated or null keys included; other columns
    are not read.
    """
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return _mapped(rows, vocabulary, "encode", "text", "ids", pa.binary()).withColumnRenamed("key", key)


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text`` of every row's identifiers, as ``encode`` gives them; null stays null."""
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return _mapped(rows, vocabulary, "decode", "ids", "text", pa.string()).withColumnRenamed("key", key)
