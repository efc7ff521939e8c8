"""Token-id files: documents as ids, each compressed on its own with a shared dictionary.

Documents are range-partitioned and sorted by ``doc_id``; each task encodes its
texts, appends an end id and writes shard files.  A zstandard dictionary trained
on the serialized ids of a bounded sample (``SAMPLE_DOCS`` documents, chosen by a
hash of their id) makes short documents small although each is a frame of its
own.  A shard holds, in this order: the magic bytes, the frames, and a
compressed footer with document ids, frame offsets and token counts; then the
footer's length and the dictionary's SHA-256.  One document is read with two
short reads (:func:`read_document`).

Words are encoded once per task and remembered (up to ``REMEMBERED_WORDS``), and
a text's ids are its words' ids joined, because white space always separates
tokens in this kind of vocabulary.  Words beyond plain Latin letters, digits and
punctuation go through the tokenizer library.

Odd input: a null or empty text gives only the end id; an empty table gives no
files and no rows; extra columns are ignored.  ``doc_id`` must not be null; a
text of any length is one frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
import sys
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.llm.vocabulary import END_OF_WORD, Vocabulary, tokenizer_file
from realty_lake.sources.raw_zone import arrow_filesystem
from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize, run_folder

SAMPLE_DOCS = 1_000
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 1 << 16
SHARD_BYTES = 128 << 20
REMEMBERED_WORDS = 600_000
MAGIC = b"TOKENS01"

_PLAIN = re.compile("[!-&(-~ß-öø-ÿ]+")
_PIECES = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_TRAILER = "<Q32s"


class _Remembered(dict):
    """Calls ``find`` for a word that isn't there yet and keeps the answer."""

    def __init__(self, find):
        super().__init__()
        self._find = find

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = self._find(word)
        return ids


class WordEncoder:
    """Ids of whole texts for a lower-case vocabulary with word ends."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        vocabulary = Vocabulary(path)
        self.id_type = vocabulary.id_type
        self._merge = vocabulary.merger()._core_bpe.encode_single_piece
        self._library = Tokenizer.from_file(path)
        self._library.no_padding()
        self._library.no_truncation()
        self._code = "H" if self.id_type == "<u2" else "I"
        self._known = _Remembered(self._word)

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters only
            return self._pack(self._merge(word.lower() + END_OF_WORD))
        if word[-1:] in b",." and word[:-1].isalpha():
            return self._known[word[:-1]] + self._pack(self._merge(word[-1:] + END_OF_WORD))
        text = word.decode("utf-8")
        lower = text.lower()
        if _PLAIN.fullmatch(lower) and "<|" not in text:
            ids = [i for piece in _PIECES.findall(lower) for i in self._merge(piece.encode() + END_OF_WORD)]
        else:
            ids = self._library.encode(text, add_special_tokens=False).ids
        return self._pack(ids)

    def _pack(self, ids: list[int]) -> bytes:
        packed = array(self._code, ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def encode(self, text: bytes) -> bytes:
        """The serialized ids of a UTF-8 text."""
        words = (text if b"<|" in text else text.lower()).split()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        return b"".join(map(self._known.__getitem__, words))


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A zstandard dictionary for serialized ids, from a bounded sample of documents."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    chosen = [r.doc_id for r in ids.collect()]
    sample = docs.where(F.col("doc_id").isin(chosen)).select(F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    encoder = WordEncoder(tokenizer_path)
    rows = [encoder.encode((r.text or "").encode()) for r in sample.limit(SAMPLE_DOCS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r for r in rows if r]).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on: the text itself serves
        return b"".join(rows)[:DICTIONARY_BYTES]


def _write_shards(folder: str, tokenizer_path: str, dictionary: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_filesystem(folder)
        encoder = WordEncoder(tokenizer_path)
        end = np.array([end_id], dtype=encoder.id_type).tobytes()
        compressor = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        digest = hashlib.sha256(dictionary).digest()
        stream, name, index, at = None, None, [], 0

        def close() -> pa.RecordBatch:
            table = np.array(index, dtype="<i8")
            footer = zstandard.compress(table.tobytes(), 3)
            stream.write(footer + struct.pack(_TRAILER, len(footer), digest))
            stream.close()
            return pa.record_batch(
                [[name], [int(table[0, 0])], [len(table)], [int(table[:, 2].sum())]], names=["file", "first_doc", "n_docs", "n_tokens"]
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if stream is None:
                    name, index, at = f"{uuid.uuid4().hex}.tokens", [], len(MAGIC)
                    stream = files.open_output_stream(f"{base}/{name}", compression=None)
                    stream.write(MAGIC)
                ids = encoder.encode(text.as_py() or b"") + end
                frame = compressor.compress(ids)
                stream.write(frame)
                index.append((doc_id, at, len(ids) // len(end)))
                at += len(frame)
                if at >= SHARD_BYTES:
                    yield close()
                    stream = None
        if stream is not None:
            yield close()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write the ids of ``docs`` in ascending ``doc_id`` order; return the manifest of shards."""
    files, base = arrow_filesystem(folder)
    files.create_dir(base, recursive=True)
    dictionary = train_dictionary(docs, tokenizer_path)
    with files.open_output_stream(f"{base}/dictionary", compression=None) as stream:
        stream.write(dictionary)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    written = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _write_shards(folder, tokenizer_path, dictionary, end_id), "file string, first_doc bigint, n_docs bigint, n_tokens bigint"
    )
    return materialize(written, "token-manifest")


def _footer(stream, size: int) -> tuple[np.ndarray, bytes]:
    stream.seek(size - struct.calcsize(_TRAILER))
    length, digest = struct.unpack(_TRAILER, stream.read(struct.calcsize(_TRAILER)))
    stream.seek(size - struct.calcsize(_TRAILER) - length)
    index = np.frombuffer(zstandard.decompress(stream.read(length)), dtype="<i8").reshape(-1, 3)
    return np.column_stack([index, np.append(index[1:, 1], size - struct.calcsize(_TRAILER) - length)]), digest


class TokenFolder:
    """Reads documents from the shards of one folder."""

    def __init__(self, folder: str, id_type: str):
        self._files, self._base = arrow_filesystem(folder)
        with self._files.open_input_stream(f"{self._base}/dictionary", compression=None) as stream:
            dictionary = stream.read()
        self._digest, self._id_type = hashlib.sha256(dictionary).digest(), id_type
        self._decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def documents(self, name: str, doc_id: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(doc_id, ids) of every document of a shard, or of the one asked for."""
        with self._files.open_input_file(f"{self._base}/{name}") as stream:
            index, digest = _footer(stream, stream.size())
            if digest != self._digest:
                raise ValueError(f"{name} was written with another dictionary")
            for doc, start, n_tokens, end in index.tolist() if doc_id is None else index[index[:, 0] == doc_id].tolist():
                stream.seek(start)
                ids = np.frombuffer(self._decompressor.decompress(stream.read(end - start)), dtype=self._id_type)
                if len(ids) != n_tokens:
                    raise ValueError(f"{name}: document {doc} has {len(ids)} ids instead of {n_tokens}")
                yield doc, ids


def read_document(manifest: DataFrame, folder: str, id_type: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from the shard whose range holds it."""
    shard = manifest.where(F.col("first_doc") <= doc_id).orderBy(F.desc("first_doc")).limit(1).collect()
    return next((ids for row in shard for _, ids in TokenFolder(folder, id_type).documents(row.file, doc_id)), None)


def _read_shards(folder: str, id_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenFolder(folder, id_type)
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs, starts, counts, sums = [], [], [], []
                for doc_id, ids in reader.documents(name):
                    docs.append(doc_id)
                    starts.append(base)
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                    base += len(ids)
                yield pa.record_batch(
                    [pa.array(c, pa.int64()) for c in (docs, starts, counts, sums)], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return run


def read_token_files(manifest: DataFrame, folder: str, id_type: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the shards.

    The manifest has one row per task or ``SHARD_BYTES`` of output; the shards' starting
    positions are added up from it on the driver.
    """
    shards = sorted(manifest.collect(), key=lambda r: r.first_doc)
    starts = np.cumsum([0, *(r.n_tokens for r in shards)]).tolist()
    places = manifest.sparkSession.createDataFrame(
        [(r.file, start) for r, start in zip(shards, starts)], "file string, start bigint"
    )
    return places.repartition(max(1, len(shards))).mapInArrow(
        _read_shards(folder, id_type), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each document's place, length and checksum."""
    path, folder = tokenizer_file("word_bpe_49k.json"), run_folder(spark, "token-files")
    manifest = write_token_files(read_table(spark, tables_dir, "documents"), folder, path)
    return read_token_files(manifest, folder, Vocabulary(path).id_type)
