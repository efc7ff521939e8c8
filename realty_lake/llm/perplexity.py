"""Documents that don't read like trusted text, by the perplexity of an n-gram model, or that are toxic by their words.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman 1998) over
runs of four bytes, counted over all trusted documents: labelled of good quality and
not toxic.  The counts stay on the cluster, cut into ``SHARDS`` by a hash of the run:

1. Texts meet the trusted ids in packed buckets, and the runs of trusted ones are counted.
2. Texts are packed into blocks, and each block sends its distinct runs to the shards.
3. A shard joins them with its part of the counts and returns one surprise per run.
4. The surprises meet the block's texts again, and each document's are added up.

So a frequent run costs one entry per block, however often it occurs, and no shard holds
more than 2**32 / ``SHARDS`` counts.  Only what concerns shorter runs is broadcast: at most
2**24 entries, whatever the corpus.

A document is rejected when its perplexity lies beyond a fence set by its own
language: the median of that language's trusted documents plus ``SPREADS`` times
the distance from there to their ``UPPER`` quantile.  Scores of short documents
lean towards the average, as if ``PRIOR_BYTES`` ordinary bytes were added.

Toxic text reads as smoothly as any other, so its words are judged apart.  For every word the
labelled documents that hold it are counted, toxic ones and others.  A word is evidence when
most of them are toxic, by more than chance gives the best of all toxic documents' words (a
likelihood-ratio test whose limit grows with their number), and they make up ``TOXIC_SHARE`` of all
toxic documents: else the ordinary words of a toxic text with many copies would count, and add up
in long clean ones.  These words meet the blocks in shards too.  A document is rejected when the log odds of its distinct evidence words, added to
those of the labels, make it ``TOXIC_ODDS`` times likelier to be toxic than not.

Texts must come in the same order when read twice, as from a stored table; a block whose
texts changed in between fails the job.

Odd input: null and empty texts score the average and stay; rows with the same id and
language are scored as one document; a null language is one of its own; a language
without trusted documents takes the widest fence; without any trusted documents all
stay; a document labelled toxic anywhere counts as toxic; words are runs of ASCII letters,
digits and all other characters beyond ASCII, so text without spaces gives hardly any
evidence; extra columns are ignored or kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.llm.hashing import distinct, hash_words, mix
from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize

SHARDS = 512
#: Trusted ids and texts meet in so many buckets, by a hash of the id.
ID_BUCKETS = 256
BLOCK_BYTES = 8 << 20
PRIOR_BYTES = 100
UPPER, SPREADS = 0.95, 6.0
TOXIC_ODDS = 20.0
#: Least share of the toxic documents that hold a word, for it to be evidence.
TOXIC_SHARE = 0.01

#: What the labels say of a document, and what a row of counts is about.
POOR, TRUSTED, TOXIC = range(3)
RUN, WORD, DOCUMENT = range(3)

#: Odd multipliers modulo 2**32 that undo each other: they deal runs evenly over the shards.
_SPREAD = 0x9E3779B1
_UNSPREAD = pow(_SPREAD, -1, 1 << 32)
_CELL = "shard int, block bigint, part int, runs binary, counts binary"
_PAD = b"\0\0\0"
_AS_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def _runs(pieces: list[bytes]) -> np.ndarray:
    """The spread code of the four bytes that end at each byte; pieces start with three bytes of context."""
    joined = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.uint32)
    codes = joined[:-3] << 24 | joined[1:-2] << 16 | joined[2:-1] << 8 | joined[3:]
    ends = np.cumsum([len(p) for p in pieces])
    inside = np.ones(len(codes), dtype=bool)
    for k in range(3):
        inside[ends[:-1] - 1 - k] = False
    return codes[inside] * np.uint32(_SPREAD)


def _words(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all pieces, and the bounds of each piece."""
    return hash_words([p[len(_PAD) :].translate(_AS_WORDS) for p in pieces])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str], list[bytes]]]:
    """Ids, languages and texts in blocks of about BLOCK_BYTES; longer texts go on in the next block."""
    ids, langs, pieces, held = [], [], [], 0
    for batch in batches:
        for doc_id, lang, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
            text = _PAD + (text or b"")
            for at in range(0, max(len(text) - 3, 1), BLOCK_BYTES):
                piece = text[at : at + BLOCK_BYTES + 3]
                if held and held + len(piece) > BLOCK_BYTES:
                    yield ids, langs, pieces
                    ids, langs, pieces, held = [], [], [], 0
                ids.append(doc_id)
                langs.append(lang)
                pieces.append(piece)
                held += len(piece)
    if ids:
        yield ids, langs, pieces


def _block_key(ids: list[int], pieces: list[bytes]) -> int:
    """The same for equal blocks only, whichever task reads them."""
    digest = xxhash.xxh3_64(repr(ids).encode())
    for piece in pieces:
        digest.update(piece)
    return digest.intdigest() - (1 << 63)


def _cells(runs: np.ndarray, counts: np.ndarray | None, block: int, part: int) -> pa.RecordBatch:
    """Ascending runs cut by shard."""
    cuts = np.searchsorted(runs, np.arange(SHARDS + 1, dtype=np.uint64) * np.uint64((1 << 32) // SHARDS))
    full = np.flatnonzero(np.diff(cuts)).tolist()
    return pa.record_batch(
        [
            pa.array(full, pa.int32()),
            pa.array([block] * len(full), pa.int64()),
            pa.array([part] * len(full), pa.int32()),
            pa.array([runs[cuts[s] : cuts[s + 1]].tobytes() for s in full], pa.binary()),
            pa.array([None if counts is None else counts[cuts[s] : cuts[s + 1]].tobytes() for s in full], pa.binary()),
        ],
        names=["shard", "block", "part", "runs", "counts"],
    )


def _packed(ids: list[int], langs: list[str], pieces: list[bytes]) -> bytes:
    table = pa.record_batch([pa.array(ids, pa.int64()), pa.array(langs, pa.string()), pa.array(pieces, pa.binary())], names=["id", "lang", "piece"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_batch(table)
    return zstandard.compress(sink.getvalue(), 6)


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(zstandard.decompress(data)).read_all()


def _bucketed(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ids by bucket, and where each bucket starts in it."""
    buckets = mix(ids.astype(np.uint64)) % np.uint64(ID_BUCKETS)
    order = np.argsort(buckets, kind="stable")
    return order, np.searchsorted(buckets[order], np.arange(ID_BUCKETS + 1, dtype=np.uint64))


_BUCKET = "bucket int, part int, data binary"


def _bucket_rows(part: int, cuts: np.ndarray, pack) -> pa.RecordBatch:
    full = np.flatnonzero(np.diff(cuts)).tolist()
    data = [pack(slice(cuts[b], cuts[b + 1])) for b in full]
    return pa.record_batch([pa.array(full, pa.int32()), pa.array([part] * len(full), pa.int32()), pa.array(data, pa.binary())], names=["bucket", "part", "data"])


def _labelled_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_ids, kinds = (column.to_numpy() for column in batch.columns)
        for kind in (POOR, TRUSTED, TOXIC):
            ids = all_ids[kinds == kind]
            order, cuts = _bucketed(ids)
            yield _bucket_rows(kind, cuts, lambda cut: ids[order[cut]].tobytes())


def _texts_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without an id are left out: no label can vouch for them."""
    for all_ids, _, all_pieces in _blocks(batches):
        known = [k for k, doc_id in enumerate(all_ids) if doc_id is not None]
        ids, pieces = [all_ids[k] for k in known], [all_pieces[k] for k in known]
        order, cuts = _bucketed(np.array(ids, dtype=np.int64))
        yield _bucket_rows(TOXIC + 1, cuts, lambda cut: _packed([ids[i] for i in order[cut]], [None] * len(order[cut]), [pieces[i] for i in order[cut]]))


def _counted(pieces: list[bytes], kinds: list[int]) -> pa.RecordBatch:
    """Runs of trusted pieces, and how many pieces hold each word: those not toxic, and the toxic ones."""
    runs, n_runs = np.unique(_runs([p for p, kind in zip(pieces, kinds) if kind == TRUSTED] or [_PAD]), return_counts=True)
    toxic = np.array(kinds) == TOXIC
    hashes, bounds = _words(pieces)
    held = [distinct(hashes[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:])]
    words, at = np.unique(np.concatenate(held), return_inverse=True)
    n_toxic = np.bincount(at, np.repeat(toxic, [len(h) for h in held]), len(words)).astype(np.int64)
    codes = [(runs * np.uint32(_UNSPREAD)).astype(np.int64), words.view(np.int64), [0]]
    others = [n_runs, np.bincount(at, minlength=len(words)) - n_toxic, [(~toxic).sum()]]
    kind = np.repeat([RUN, WORD, DOCUMENT], [len(c) for c in codes])
    n_toxic = np.concatenate([np.zeros(len(runs), np.int64), n_toxic, [toxic.sum()]])
    return pa.record_batch([pa.array(kind, pa.int32()), *(pa.array(c, pa.int64()) for c in (np.concatenate(codes), np.concatenate(others), n_toxic))], names=["kind", "code", "n", "toxic"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of labelled texts; a bucket's labelled ids come before its texts."""
    current, labelled, pieces, kinds, held = None, {}, [], [], 0
    for batch in batches:
        for bucket, part, data in zip(*(column.to_pylist() for column in batch.columns)):
            if bucket != current:
                current, labelled = bucket, {}
            if part <= TOXIC:
                labelled.setdefault(part, []).append(np.frombuffer(data, dtype=np.int64))
                continue
            table = _unpacked(data)
            found = np.full(len(table), -1)
            for kind, ids in labelled.items():
                if len(ids) > 1:
                    ids[:] = [np.concatenate(ids)]
                found[np.isin(table["id"].to_numpy(), ids[0])] = kind
            for piece in table["piece"].filter(pa.array(found >= 0)).to_pylist():
                pieces.append(piece)
                held += len(piece)
            kinds += found[found >= 0].tolist()
            if held >= BLOCK_BYTES:
                yield _counted(pieces, kinds)
                pieces, kinds, held = [], [], 0
    if pieces:
        yield _counted(pieces, kinds)


def labelled_counts(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """(kind, code, n, toxic), given each labelled document's kind (doc_id, kind).

    RUN: how often trusted texts hold a run of four bytes.  WORD: how many other and how many
    toxic documents hold a word.  DOCUMENT: how many other and toxic documents there are.
    """
    rows = kinds.where("doc_id is not null").select("doc_id", "kind").mapInArrow(_labelled_ids, _BUCKET).unionAll(texts.mapInArrow(_texts_by_id, _BUCKET))
    met = rows.repartition("bucket").sortWithinPartitions("bucket", "part")
    counts = met.mapInArrow(_count, "kind int, code bigint, n bigint, toxic bigint")
    return counts.groupBy("kind", "code").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def toxic_words(counts: DataFrame) -> tuple[DataFrame, float]:
    """(word, weight): log odds of the words that are evidence of toxic text; and the log odds of the labels."""
    others, toxic = counts.where(F.col("kind") == DOCUMENT).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    words = counts.where((F.col("kind") == WORD) & (F.col("toxic") > 0))
    limit = 2 * np.log(max(words.count(), 1))
    share = toxic / max(toxic + others, 1)
    held = F.col("n") + F.col("toxic")
    surplus = lambda seen, part: F.when(seen > 0, seen * F.log(seen / (held * part))).otherwise(0.0)
    ratio = 2 * (surplus(F.col("toxic"), F.lit(share)) + surplus(F.col("n"), F.lit(1 - share)))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1) * (others + 1) / (F.col("n") + 0.5))
    telling = (F.col("toxic") > F.col("n")) & (F.col("toxic") > held * share) & (F.col("toxic") >= TOXIC_SHARE * toxic)
    evidence = words.where(telling & (ratio > float(limit)))
    return evidence.select(F.col("code").alias("word"), weight.alias("weight")), float(np.log((toxic + 0.5) / (others + 0.5)))


def _counted_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = batch.column(0).to_numpy().astype(np.uint32) * np.uint32(_SPREAD)
        order = np.argsort(runs)
        yield _cells(runs[order], batch.column(1).to_numpy()[order], 0, 0)


def _asked_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, _, pieces in _blocks(batches):
        yield _cells(distinct(_runs(pieces)), None, _block_key(ids, pieces), 1)


def _word_cells(words: np.ndarray, weights: np.ndarray | None, block: int, part: int) -> pa.RecordBatch:
    """Ascending words cut by shard; their shards are numbered behind those of the runs."""
    cuts = np.append(np.searchsorted(words, np.arange(SHARDS, dtype=np.uint64) * np.uint64((1 << 64) // SHARDS)), len(words))
    full = np.flatnonzero(np.diff(cuts)).tolist()
    return pa.record_batch(
        [
            pa.array([SHARDS + s for s in full], pa.int32()),
            pa.array([block] * len(full), pa.int64()),
            pa.array([part] * len(full), pa.int32()),
            pa.array([words[cuts[s] : cuts[s + 1]].tobytes() for s in full], pa.binary()),
            pa.array([None if weights is None else weights[cuts[s] : cuts[s + 1]].tobytes() for s in full], pa.binary()),
        ],
        names=["shard", "block", "part", "runs", "counts"],
    )


def _evidence_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(0).to_numpy().view(np.uint64)
        order = np.argsort(words)
        yield _word_cells(words[order], batch.column(1).to_numpy()[order], 0, 0)


def _held_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, _, pieces in _blocks(batches):
        yield _word_cells(distinct(_words(pieces)[0]), None, _block_key(ids, pieces), 1)


_EVIDENCE = np.dtype([("word", np.uint64), ("weight", np.float64)])


def _found_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The evidence among the words of each block; a shard's evidence comes before the blocks' words."""
    shard, known = None, np.empty(0, _EVIDENCE)
    for batch in batches:
        rows = []
        for row_shard, block, part, words, weights in zip(*(column.to_pylist() for column in batch.columns)):
            if row_shard != shard:
                shard, known = row_shard, np.empty(0, _EVIDENCE)
            words = np.frombuffer(words, dtype=np.uint64)
            if part == 0:
                more = np.empty(len(words), _EVIDENCE)
                more["word"], more["weight"] = words, np.frombuffer(weights)
                known = np.concatenate([known, more])
            elif len(found := known[np.isin(known["word"], words)]):
                rows.append((block, shard, found.tobytes()))
        blocks, shards, data = zip(*rows) if rows else ([], [], [])
        yield pa.record_batch([pa.array(blocks, pa.int64()), pa.array(shards, pa.int32()), pa.array(data, pa.binary())], names=["block", "shard", "data"])


def _toxicity(pieces: list[bytes], evidence: np.ndarray) -> np.ndarray:
    """Sum of the weights of each piece's distinct evidence words."""
    if not len(evidence):
        return np.zeros(len(pieces))
    evidence = np.sort(evidence, order="word")
    words, bounds = _words(pieces)
    at = np.minimum(np.searchsorted(evidence["word"], words), len(evidence) - 1)
    hits = np.flatnonzero(evidence["word"][at] == words)
    pairs = distinct((np.searchsorted(bounds, hits, side="right") - 1) * len(evidence) + at[hits])
    return np.bincount(pairs // len(evidence), evidence["weight"][pairs % len(evidence)], len(pieces))


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block, sorted behind its surprises."""
    for ids, langs, pieces in _blocks(batches):
        key, data = _block_key(ids, pieces), _packed(ids, langs, pieces)
        yield pa.record_batch([pa.array([key]), pa.array([2 * SHARDS], pa.int32()), pa.array([data], pa.binary())], names=["block", "shard", "data"])


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many runs occur one to four times."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def _discounted(counts: np.ndarray, context: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Discounted share of each run in its context, and the mass each context leaves to shorter runs."""
    discount = discounts(*(int((counts == k).sum()) for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]
    total = np.bincount(context, weights=counts, minlength=contexts)
    left = np.bincount(context, weights=discount, minlength=contexts)
    return (counts - discount) / total[context], np.where(total > 0, left / np.maximum(total, 1), 1.0)


def after_two_bytes(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of a byte after two others, for all 2**24 runs of three, from the seen ones and their counts."""
    pairs, pair_counts = np.unique(codes & 0xFFFF, return_counts=True)  # distinct bytes before each pair
    singles = np.bincount(pairs & 0xFF, minlength=256)  # distinct bytes before each byte
    single_share, single_left = _discounted(singles[singles > 0], np.zeros((singles > 0).sum(), int), 1)
    after_nothing = np.full(256, single_left[0] / 256)
    after_nothing[singles > 0] += single_share
    pair_share, pair_left = _discounted(pair_counts, pairs >> 8, 256)
    after_one = pair_left[:, None] * after_nothing[None, :]
    after_one[pairs >> 8, pairs & 0xFF] += pair_share
    share, left = _discounted(counts, codes >> 8, 1 << 16)
    table = (left.astype(np.float32).reshape(256, 256, 1) * after_one.astype(np.float32)[None, :, :]).reshape(-1)
    table[codes] += share.astype(np.float32)
    return table


class Shorter:
    """What runs of four need from shorter ones: each context's total and left mass, and the byte's chance after two."""

    def __init__(self, taken: np.ndarray, contexts: np.ndarray, totals: np.ndarray, left: np.ndarray, endings: np.ndarray, before: np.ndarray):
        self.taken = taken
        self.total = np.zeros(1 << 24, dtype=np.float32)
        self.total[contexts] = totals
        self.left = np.ones(1 << 24, dtype=np.float32)
        self.left[contexts] = left / totals
        self.chance = after_two_bytes(endings, before)

    def surprise(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bits of surprise of the last byte of each run of four, which trusted text holds ``counts`` times."""
        context = codes >> 8
        seen = (counts - self.taken[np.minimum(counts, 3)]) / np.maximum(self.total[context], 1)
        return -np.log2(seen + self.left[context] * self.chance[codes & 0xFFFFFF]).astype(np.float32)


def _answers(shorter):
    """Surprises of the runs each block asked for; a shard's counts come before its questions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shard, known, counts = None, None, [], []
        for batch in batches:
            model = model or Shorter(*shorter.value)
            blocks, shards, answers = [], [], []
            for row_shard, block, part, runs, row_counts in zip(*(column.to_pylist() for column in batch.columns)):
                if row_shard != shard:
                    shard, known, counts = row_shard, [], []
                runs = np.frombuffer(runs, dtype=np.uint32)
                if part == 0:
                    known.append(runs)
                    counts.append(np.frombuffer(row_counts, dtype=np.int64))
                    continue
                if len(known) != 1:
                    all_runs = np.concatenate([*known, np.empty(0, np.uint32)])
                    order = np.argsort(all_runs)
                    known, counts = [all_runs[order]], [np.concatenate([*counts, np.empty(0, np.int64)])[order]]
                found = np.zeros(len(runs), dtype=np.int64)
                if len(known[0]):
                    at = np.minimum(np.searchsorted(known[0], runs), len(known[0]) - 1)
                    found = np.where(known[0][at] == runs, counts[0][at], 0)
                blocks.append(block)
                shards.append(shard)
                answers.append(model.surprise(runs * np.uint32(_UNSPREAD), found).astype(np.float16).tobytes())
            yield pa.record_batch([pa.array(blocks, pa.int64()), pa.array(shards, pa.int32()), pa.array(answers, pa.binary())], names=["block", "shard", "data"])

    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surprise, length and toxicity of each piece; a block's surprises and evidence come by shard, then its texts.

    Equal blocks, from repeated rows, share a key: each shard's answer counts once.
    """
    current, answers = None, {}
    for batch in batches:
        for block, shard, data in zip(*(column.to_pylist() for column in batch.columns)):
            if block != current:
                current, answers = block, {}
            if shard < 2 * SHARDS:
                answers[shard] = data
                continue
            table = _unpacked(data)
            pieces = table["piece"].to_pylist()
            runs = _runs(pieces)
            asked, bits = distinct(runs), np.frombuffer(b"".join(a for s, a in answers.items() if s < SHARDS), dtype=np.float16)
            if len(asked) != len(bits):
                raise RuntimeError("the texts changed between two readings; store them as a table first")
            lengths = np.array([len(p) - 3 for p in pieces], dtype=np.int64)
            sums = np.append(0.0, np.cumsum(bits[np.searchsorted(asked, runs)], dtype=np.float64))
            ends = np.cumsum(lengths)
            toxicity = _toxicity(pieces, np.frombuffer(b"".join(a for s, a in answers.items() if s >= SHARDS), dtype=_EVIDENCE))
            yield pa.record_batch(
                [table["id"].combine_chunks(), table["lang"].combine_chunks(), pa.array(sums[ends] - sums[ends - lengths]), pa.array(lengths), pa.array(toxicity)],
                names=["doc_id", "lang", "bits", "n_bytes", "toxicity"],
            )


def _shorter_runs(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """Arguments of Shorter: at most 2**24 contexts and as many endings, whatever the size of the corpus."""
    n = F.col("n")
    taken = discounts(*counts.agg(*[F.count_if(n == k) for k in (1, 2, 3, 4)]).first())
    left = F.sum(F.when(n == 1, taken[1]).when(n == 2, taken[2]).otherwise(taken[3]))
    contexts = counts.groupBy(F.shiftright("code", 8).cast("int").alias("context")).agg(F.sum("n").alias("total"), left.alias("left")).toArrow()
    endings = counts.groupBy(F.col("code").bitwiseAND(0xFFFFFF).cast("int").alias("ending")).agg(F.count("n").alias("before")).toArrow()
    return taken, *(t[c].to_numpy() for t in (contexts, endings) for c in t.column_names)


def surprises(texts: DataFrame, counts: DataFrame, evidence: DataFrame | None = None) -> DataFrame:
    """(doc_id, lang, bits, n_bytes, toxicity) of each text (doc_id, lang, text as binary), given the trusted runs' counts and toxic words."""
    shorter = texts.sparkSession.sparkContext.broadcast(_shorter_runs(counts))
    cells = counts.mapInArrow(_counted_cells, _CELL).unionAll(texts.mapInArrow(_asked_cells, _CELL))
    answers = cells.repartition("shard").sortWithinPartitions("shard", "part").mapInArrow(_answers(shorter), "block bigint, shard int, data binary")
    if evidence is not None:
        words = evidence.mapInArrow(_evidence_cells, _CELL).unionAll(texts.mapInArrow(_held_cells, _CELL))
        answers = answers.unionAll(words.repartition("shard").sortWithinPartitions("shard", "part").mapInArrow(_found_evidence, "block bigint, shard int, data binary"))
    met = answers.unionAll(texts.mapInArrow(_packed_texts, "block bigint, shard int, data binary"))
    sums = met.repartition("block").sortWithinPartitions("block", "shard").mapInArrow(_sums, "doc_id bigint, lang string, bits double, n_bytes bigint, toxicity double")
    return sums.groupBy("doc_id", "lang").agg(F.sum("bits").alias("bits"), F.sum("n_bytes").alias("n_bytes"), F.max("toxicity").alias("toxicity"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, toxicity, kept) of every document; toxicity is the log odds of being toxic."""
    texts = docs.select(F.col("doc_id").cast("long"), "lang", F.col("text").cast("binary").alias("text"))
    kind = F.when(F.max("toxic") == 1, TOXIC).when(F.max("quality") == 1, TRUSTED).otherwise(POOR)
    kinds = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(kind.alias("kind"))
    trusted = kinds.where(F.col("kind") == TRUSTED).select("doc_id")
    counts = materialize(labelled_counts(texts, kinds), "labelled-counts")
    runs = counts.where(F.col("kind") == RUN).select("code", "n")
    if runs.isEmpty():
        unknown = F.lit(None).cast("double")
        return texts.select("doc_id", "lang", unknown.alias("perplexity"), unknown.alias("threshold"), unknown.alias("toxicity"), F.lit(True).alias("kept"))
    evidence, label_odds = toxic_words(counts)
    sums = materialize(surprises(texts, runs, evidence), "surprises")
    average = sums.agg(F.sum("bits") / F.sum("n_bytes")).first()[0] or 0.0
    bits = (F.col("bits") + PRIOR_BYTES * average) / (F.col("n_bytes") + PRIOR_BYTES)
    # Rounded, so that exact quantiles count a few thousand values instead of holding every document's.
    scores = sums.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.round(F.pow(F.lit(2.0), bits), 2).alias("perplexity"), (F.col("toxicity") + label_odds).alias("toxicity"))
    middle, upper = F.percentile("perplexity", F.lit(0.5)), F.percentile("perplexity", F.lit(UPPER))
    fences = scores.join(trusted, "doc_id", "left_semi").groupBy("lang").agg((middle + SPREADS * (upper - middle)).alias("threshold"))
    # Stored, so that Spark knows its size before it picks the join below.
    fences = materialize(fences, "fences")
    widest = fences.agg(F.max("threshold")).first()[0]
    judged = scores.join(fences, "lang", "left").withColumn("threshold", F.coalesce("threshold", F.lit(widest)))
    kept = (F.col("perplexity") <= F.col("threshold")) & (F.col("toxicity") < float(np.log(TOXIC_ODDS)))
    return judged.select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), "perplexity", "threshold", "toxicity", kept.alias("kept"))


def trusted_style(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that read like trusted text and aren't toxic."""
    rejected = score_documents(docs, labels).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity, its language's limit and the verdict of every document."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
