"""Byte-pair encoding and decoding with a lexicon of frequent words.

The lexicon is a minimal acyclic transducer: an automaton that accepts the
frequent words, shares their prefixes and suffixes, and adds up a number along
its arcs that is the word's place in a table of ids.  It is stored as flat
arrays in one file that Spark ships to the executors, where tasks memory-map it.
Words outside the lexicon are merged by the vocabulary's rules, so the ids
never depend on which words the lexicon holds.

A word is a stretch of text that starts at the beginning or at a space before a
character that isn't white space; the tokenizer always separates tokens there.
Word counts come from the whole corpus: each input partition adds the words it
holds at least ``MIN_LOCAL`` times, so only those are shuffled.  The lexicon
keeps the ``LEXICON_WORDS`` most frequent.

Odd input: a null text is an empty one, with no ids; special tokens written out
in a text get their own id, like the tokenizer library's default; an empty table
gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.llm.vocabulary import Vocabulary, tokenizer_file
from realty_lake.sources.raw_zone import arrow_filesystem
from realty_lake.sources.tables import read_table
from realty_lake.workspace import run_folder

LEXICON_WORDS = 1 << 16
LONGEST_WORD = 64
MIN_LOCAL = 4
REMEMBERED_WORDS = 600_000

#: The split rule of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as that rule sees it.
_GAP = r"\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_WORD_START = f"(?= [^{_GAP}])"


def split_words(text: str) -> list[str]:
    return re.split(_WORD_START, text)


class Automaton:
    """A minimal acyclic automaton over byte strings that numbers them in sorted order.

    ``arcs`` holds state * 256 + byte in ascending order, ``targets`` the state each
    arc leads to and ``skipped`` how many words sort before those behind the arc.
    """

    def __init__(self, arcs: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray, root: int):
        self.arcs, self.targets, self.skipped, self.final, self.root = arcs, targets, skipped, final, root

    @classmethod
    def build(cls, words: Sequence[bytes]) -> Automaton:
        """From distinct words in ascending order: finished suffixes are merged with equal ones."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []  # words behind each finished state
        path: list[list] = [[False, []]]  # open states of the last word: final?, [(byte, state)]

        def finish(down_to: int, word: bytes) -> None:
            while len(path) > down_to:
                final, arcs = path.pop()
                shape = (final, tuple(arcs))
                if shape not in known:
                    known[shape] = len(sizes)
                    sizes.append(final + sum(sizes[state] for _, state in arcs))
                if path:
                    path[-1][1].append((word[len(path) - 1], known[shape]))

        last = b""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            finish(shared + 1, last)
            path.extend([False, []] for _ in word[shared:])
            path[-1][0] = True
            last = word
        finish(0, last)
        rows = []
        for (final, arcs), state in known.items():
            before = int(final)
            for byte, target in arcs:
                rows.append((state * 256 + byte, target, before))
                before += sizes[target]
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
        final = np.array([shape[0] for shape in known], dtype=np.int64)
        return cls(table[:, 0], table[:, 1], table[:, 2], final, len(sizes) - 1)

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """The number of each word, -1 for those it doesn't accept; all words step together."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root)
        number = np.zeros(len(words), dtype=np.int64)
        alive = np.flatnonzero(lengths <= LONGEST_WORD)
        state[lengths > LONGEST_WORD] = -1
        for k in range(LONGEST_WORD):
            alive = alive[lengths[alive] > k]
            if not len(alive) or not len(self.arcs):
                break
            wanted = state[alive] * 256 + text[starts[alive] + k]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            state[alive[~found]] = -1
            alive, arc = alive[found], arc[found]
            state[alive] = self.targets[arc]
            number[alive] += self.skipped[arc]
        accepted = (state >= 0) & (self.final[state] == 1)
        return np.where(accepted, number, -1)


def _count_words():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            kept = [(w.encode(), n) for w, n in counts.items() if n >= MIN_LOCAL and len(w) <= LONGEST_WORD]
            counts.clear()
            return pa.record_batch([pa.array([w for w, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py() or ""))
                if len(counts) > REMEMBERED_WORDS:
                    yield flush()
        yield flush()

    return run


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of the corpus, at most ``most`` of them, in ascending order."""
    counts = docs.select("text").mapInArrow(_count_words(), "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return sorted(bytes(r.word) for r in counts.where("length(word) > 0").orderBy(F.desc("n"), "word").limit(most).collect())


class _Ids:
    """Exact ids of one word, by the vocabulary's merge rules."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode = vocabulary.merger(PATTERN).encode_ordinary

    def __call__(self, word: str) -> bytes:
        return np.array(self._encode(word), dtype="<u4").tobytes()


def write_lexicon(spark: SparkSession, words: list[bytes], tokenizer_path: str) -> str:
    """Compile the lexicon into one file and ship it; returns the name it has on executors."""
    automaton, ids = Automaton.build(words), _Ids(Vocabulary(tokenizer_path))
    outputs = [ids(w.decode()) for w in words]
    ends = np.cumsum([0, *(len(o) // 4 for o in outputs)])
    parts = [automaton.arcs, automaton.targets, automaton.skipped, automaton.final, ends, np.frombuffer(b"".join(outputs), "<u4")]
    header = np.array([automaton.root, *map(len, parts)])
    folder, name = run_folder(spark, "lexicon"), f"lexicon-{uuid.uuid4().hex}.bin"
    files, base = arrow_filesystem(folder)
    files.create_dir(base, recursive=True)
    with files.open_output_stream(f"{base}/{name}", compression=None) as stream:
        for part in (header, *parts):
            stream.write(part.astype("<i8").tobytes())
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def open_lexicon(path: str) -> tuple[Automaton, np.ndarray, np.ndarray]:
    """The memory-mapped automaton, the bounds of each word's ids, and all ids."""
    flat = np.memmap(path, dtype="<i8", mode="r")
    root, *lengths = flat[:7].tolist()
    parts = np.split(flat[7:], np.cumsum(lengths)[:-1])
    return Automaton(*parts[:4], root), parts[4], parts[5]


class Codec:
    """Encodes and decodes whole texts inside a task."""

    def __init__(self, tokenizer_path: str, lexicon: str | None = None):
        vocabulary = Vocabulary(tokenizer_path)
        self._merge = _Ids(vocabulary)
        self._special = {text: np.array([i], "<u4").tobytes() for text, i in vocabulary.special.items()}
        self._any_special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self._lexicon = open_lexicon(lexicon) if lexicon else None
        self._known: dict[str, bytes] = {}
        self._bytes = [b""] * vocabulary.size
        for token, i in [*vocabulary.ids.items(), *((t.encode(), i) for t, i in vocabulary.special.items())]:
            self._bytes[i] = token

    def learn(self, words: set[str]) -> None:
        """Look new words up in the lexicon, all at once, and merge the rest."""
        new = list(words.difference(self._known))
        if self._lexicon and new:
            automaton, bounds, ids = self._lexicon
            numbers = automaton.find([w.encode() for w in new])
            rest = []
            for word, number in zip(new, numbers.tolist()):
                if number < 0:
                    rest.append(word)
                else:
                    self._known[word] = ids[bounds[number] : bounds[number + 1]].astype("<u4").tobytes()
            new = rest
        for word in new:
            self._known[word] = self._merge(word)

    def encode_all(self, texts: Sequence[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        split = []
        for text in texts:
            parts = self._any_special.split(text) if self._any_special and "<" in text else [text]
            split.append([split_words(p) if i % 2 == 0 else p for i, p in enumerate(parts)])
        self.learn({w for parts in split for p in parts[::2] for w in p})
        for parts in split:
            yield b"".join(self._special[p] if isinstance(p, str) else b"".join(map(self._known.__getitem__, p)) for p in parts)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _encode(tokenizer_path: str, lexicon: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_path, SparkFiles.get(lexicon))
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                ids = list(codec.encode_all([t or "" for t in part.column(1).to_pylist()]))
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return run


def encode_documents(docs: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, ids): the ids of each whole text, serialized as little-endian unsigned 32-bit integers."""
    lexicon = write_lexicon(docs.sparkSession, frequent_words(docs, lexicon_words), tokenizer_path)
    return docs.select("doc_id", "text").mapInArrow(_encode(tokenizer_path, lexicon), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def _decode(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids.as_py()
                decoded = codec.decode(ids).encode()
                rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def digest_round_trip(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode serialized ids again; token count and digests of ids and decoded text per document."""
    return encoded.mapInArrow(_decode(tokenizer_path), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; report its tokens and both digests."""
    path = tokenizer_file("byte_bpe_50k.json")
    return digest_round_trip(encode_documents(read_table(spark, tables_dir, "documents"), path), path)
