"""Token ids of a corpus as memory-mappable Arrow files of equal-length sequences.

Documents are ordered by the whole cluster (a range partition per file), encoded and
packed one after another into sequences of a fixed length. Each part is two Arrow
IPC files:

* ``*.sequences.arrow``: ``tokens`` (fixed-size list of uint16, or uint32 for large
  vocabularies) and ``mask`` (fixed-size list of bool, false on the padding of the
  part's last sequence). All record batches but the last hold the same number of
  sequences, so sequence i is row ``i % rows`` of batch ``i // rows``, and a memory
  map gives it without copying.
* ``*.documents.arrow``: ``doc_id``, ``start`` (first token in this part) and
  ``n_tokens`` of each document, in order.

File names are unique to a task attempt and the returned table of parts names only
those of successful attempts, so a lost executor or a speculative copy leaves
nothing that a reader would pick up.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from tabflow.llm.texts import slices
from tabflow.session import materialize

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 128
CACHED_CHUNKS = 1_000_000  # about 120 bytes each, and as many again of the cache before
MARK = "\x01"
_WORD_END = re.compile(rb"([a-z])([!-/:-@\[-`{-~])")
PARTS = "part long, sequences string, documents string, n_documents long, n_tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class ChunkEncoder:
    """Encodes texts, running the tokenizer once per distinct chunk: a word, or what follows it up
    to the next white space.

    A tokenizer that drops white space and case and parts words from punctuation encodes every
    chunk on its own, so a text's ids are its chunks' ids in order. Texts that spell out a special
    token are encoded whole, as are all texts for a tokenizer that treats some sample texts
    differently."""

    def __init__(self, path: str, cached_chunks: int = CACHED_CHUNKS):
        self.limit = cached_chunks
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.cache: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # the cache before; chunks still in use move on from it
        ids = lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        self.mark = ids(MARK)
        self.by_chunk = len(self.mark) == 1 and all(
            ids(t) == [i for c in self._chunks(t.encode()) for i in ids(c.decode())]
            for t in ("a b", " a  B.\n", "It's a'x\ta\r\n\n1 2", "\x0b\x0c éa,Bb!!.c é.", "Ab-cd_e9.#f (g) <h>"))

    def _chunks(self, text: bytes | None) -> list[bytes] | None:
        lower = (text or b"").lower()
        return None if any(t in lower for t in self.special) else _WORD_END.sub(rb"\1 \2", lower).split()

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode the chunks in joined runs, told apart by the id of a control character."""
        own = [c for c in chunks if MARK.encode() in c]
        for c, ids in zip(own, self._ids([c.decode() for c in own])):
            self.cache[c] = ids
        chunks = [c for c in chunks if MARK.encode() not in c]
        for i in range(0, len(chunks), 5000):
            run = chunks[i:i + 5000]
            joined = f" {MARK} ".join([c.decode() for c in run])
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(ids == self.mark[0])
            starts, raw, size = [0, *(ends + 1).tolist()], ids.tobytes(), self.dtype.itemsize
            for c, a, b in zip(run, starts, [*ends.tolist(), len(ids)], strict=True):
                self.cache[c] = raw[a * size:b * size]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``; null is encoded as the empty text."""
        if not self.by_chunk:
            return self._ids([(t or b"").decode() for t in texts])
        chunks = [self._chunks(t) for t in texts]
        if len(self.cache) > self.limit:
            self.older, self.cache = self.cache, {}
        new = set().union(*filter(None, chunks)).difference(self.cache)
        again = new.intersection(self.older)
        self.cache.update(zip(again, map(self.older.__getitem__, again)))
        self._learn(list(new - again))
        return [self._ids([t.decode()])[0] if c is None else b"".join(map(self.cache.__getitem__, c)) for t, c in zip(texts, chunks)]


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the path there. Hadoop's names for S3, s3a and s3n, are known as well."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


class _PartWriter:
    """Packs documents into one part's two files, holding one record batch in memory."""

    def __init__(self, folder: str, part: int, dtype: np.dtype, length: int):
        self.files, path = open_folder(folder)
        self.name = f"part-{part:06d}-{uuid.uuid4().hex}"
        self.files.create_dir(path, recursive=True)
        self.dtype, self.length = dtype, length
        self.types = [pa.list_(pa.from_numpy_dtype(dtype), length), pa.list_(pa.bool_(), length)]
        self.schema = pa.schema([("tokens", self.types[0]), ("mask", self.types[1])])
        self.out = self.files.open_output_stream(f"{path}/{self.name}.sequences.arrow")
        self.index_out = self.files.open_output_stream(f"{path}/{self.name}.documents.arrow")
        self.sequences = pa.ipc.new_file(self.out, self.schema)
        self.index = pa.ipc.new_file(self.index_out, DOCUMENTS)
        self.waiting, self.waiting_bytes, self.n_tokens, self.n_documents = [], 0, 0, 0

    def add(self, doc_ids: pa.Array, texts: list[bytes]) -> None:
        sizes = np.array([len(t) // self.dtype.itemsize for t in texts], np.int64)
        starts = self.n_tokens + np.cumsum(sizes) - sizes
        self.index.write_batch(pa.record_batch([doc_ids, pa.array(starts), pa.array(sizes)], schema=DOCUMENTS))
        self.n_tokens += int(sizes.sum())
        self.n_documents += len(texts)
        self.waiting += texts
        self.waiting_bytes += sum(map(len, texts))
        if self.waiting_bytes >= BATCH_SEQUENCES * self.length * self.dtype.itemsize:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        tokens = np.frombuffer(b"".join(self.waiting), self.dtype)
        full = BATCH_SEQUENCES * self.length
        end = len(tokens) if last else len(tokens) // full * full
        for i in range(0, end, full):
            run = tokens[i:min(i + full, end)]
            pad = -len(run) % self.length
            mask = np.arange(len(run) + pad) < len(run)
            run = np.pad(run, (0, pad))
            self.sequences.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), type=t) for x, t in zip((run, mask), self.types)],
                schema=self.schema))
        self.waiting = [tokens[end:].tobytes()]
        self.waiting_bytes = len(self.waiting[0])

    def close(self) -> tuple:
        self._write(last=True)
        for x in (self.sequences, self.index, self.out, self.index_out):
            x.close()
        return f"{self.name}.sequences.arrow", f"{self.name}.documents.arrow", self.n_documents, self.n_tokens


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      order: Sequence[str | Column] = ("doc_id",), length: int = SEQUENCE_LENGTH,
                      cached_chunks: int = CACHED_CHUNKS) -> DataFrame:
    """Encode every text of ``docs`` (null as the empty text), append ``end_id`` to each
    document and write them in ``order``. Returns the table of parts (see ``PARTS``),
    in order of ``part``; an empty table gives no parts.

    ``folder`` is a path or URI that all executors share. ``cached_chunks`` trades a Python worker's
    memory for speed."""
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    rows = docs.select(F.col("doc_id").cast(LongType()), F.col("text").cast("string"),
                       *[k.alias(f"__order{i}") for i, k in enumerate(keys)])
    sort = [f"__order{i}" for i in range(len(keys))]
    rows = rows.repartitionByRange(*sort).sortWithinPartitions(*sort, "text").select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, encoder = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for rows in slices(batch, 1):
                encoder = encoder or shared_encoder(tokenizer_path, cached_chunks)
                writer = writer or _PartWriter(folder, part, encoder.dtype, length)
                end = np.array([end_id], encoder.dtype).tobytes()
                writer.add(rows.column(0), [t + end for t in encoder.encode(rows.column(1).cast(pa.binary()).to_pylist())])
        if writer:
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "sequences", "documents", "n_documents", "n_tokens"),
                                                       (part, *writer.close())))])

    return materialize(rows.mapInArrow(run, PARTS), "token-parts")


@cache
def shared_encoder(path: str, cached_chunks: int) -> ChunkEncoder:
    """The encoder of this Python worker: its cache lives on from task to task."""
    return ChunkEncoder(path, cached_chunks)


def _part_documents(folder: str, sequences: str, documents: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches of a part's documents, each with the documents' tokens in one array."""
    files, path = open_folder(folder)
    local = isinstance(files, fs.LocalFileSystem)
    open_file = (lambda n: pa.memory_map(f"{path}/{n}")) if local else (lambda n: files.open_input_file(f"{path}/{n}"))
    with open_file(sequences) as s, open_file(documents) as d:
        tokens, index = pa.ipc.open_file(s), pa.ipc.open_file(d)
        full = BATCH_SEQUENCES * tokens.schema.field("tokens").type.list_size
        for i in range(index.num_record_batches):
            docs = index.get_batch(i)
            start, end = docs["start"][0].as_py(), docs["start"][-1].as_py() + docs["n_tokens"][-1].as_py()
            runs = [tokens.get_batch(b)["tokens"].flatten().to_numpy() for b in range(start // full, max(end - 1, start) // full + 1)]
            first = start // full * full
            yield docs, (runs[0] if len(runs) == 1 else np.concatenate(runs))[start - first:end - first]


def read_token_documents(spark: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """Read the files back, one task per part: per document doc_id, ``start`` (tokens of
    all documents before it), n_tokens and ids_crc32 (crc32 of its ids as little-endian
    32-bit integers).

    The driver adds up one token count per part for the parts' offsets."""
    rows, offset = [], 0
    for p in sorted(parts.collect(), key=lambda p: p["part"]):
        rows.append((p["sequences"], p["documents"], offset))
        offset += p["n_tokens"]
    result = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not rows:
        return spark.createDataFrame([], result)

    def run(batches):
        for batch in batches:
            for part in batch.to_pylist():
                for docs, tokens in _part_documents(folder, part["sequences"], part["documents"]):
                    ends = np.cumsum(docs["n_tokens"].to_numpy())
                    wide = tokens.astype("<u4")
                    crc = [zlib.crc32(wide[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
                    start = docs["start"].to_numpy() + part["offset"]
                    yield pa.RecordBatch.from_arrays([docs["doc_id"], pa.array(start), docs["n_tokens"], pa.array(crc, pa.int64())],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])

    named = spark.createDataFrame(rows, "sequences string, documents string, offset long")
    return named.repartition(len(rows)).mapInArrow(run, result)
