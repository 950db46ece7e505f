"""Token files: a concatenated id array with Elias-Fano coded document boundaries.

``write_token_files`` sorts documents by id, encodes their texts inside the tasks and writes
binary files of a bounded number of tokens; ``read_token_files`` reads them back as rows, and
``TokenFile`` gives one document of a file without decoding the others.

File layout, all numbers little-endian: the magic ``TOKF1``, a JSON header of fixed length,
then the sections that the header lists: document ids and document ends (both Elias-Fano) and
the token ids (16 bits each if all fit, else 32). Elias-Fano splits each number of a rising
sequence into low bits, stored as they are, and high bits, stored in unary: about two bits a
number more than the low bits. A 32-bit sample of every 256th one-bit's position makes a lookup
read a short stretch of the unary part only, so no table of 64-bit offsets is kept.

Defined cases: a null text is an empty one; rows with equal ids are all kept; rows without an id
come first; an empty table gives no file and no row. Files carry unique names and only those in
the manifest, which Spark commits as a whole, count: a repeated or lost task does no harm.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.store import file_system, qualified
from ledgerlens.llm.units import UnitEncoder, joined, text_slices

MAGIC, HEADER = b"TOKF1", 1024
SAMPLE = 256


class EliasFano:
    """A sequence of integers that never falls, readable at any place."""

    def __init__(self, n: int, first: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.first, self.low_bits, self.low, self.high, self.samples = n, first, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, first = len(values), int(values[0]) if len(values) else 0
        x = (values - first).astype(np.uint64)
        low_bits = max(0, int(x[-1]) // n).bit_length() if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((x[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (x >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, first, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def __getitem__(self, i: int) -> int:
        """The i-th number: the place of the i-th one-bit gives its high part."""
        place, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, left = place // 8, left + bin(int(self.high[place // 8]) & ((1 << place % 8) - 1)).count("1")
        while left >= (ones := int(self.high[byte]).bit_count()):
            byte, left = byte + 1, left - ones
        inside = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left]
        at, low = i * self.low_bits, 0
        if self.low_bits:
            word = int.from_bytes(self.low[at // 8:(at + self.low_bits + 7) // 8].tobytes(), "little")
            low = word >> at % 8 & (1 << self.low_bits) - 1
        return self.first + ((byte * 8 + int(inside) - i) << self.low_bits | low)

    def decode(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1, dtype=np.int64)
        return self.first + (high << self.low_bits | low)


class TokenFile:
    """The content of one token file. ``ids`` may be null for rows at the start (``unnamed``)."""

    def __init__(self, content: bytes):
        if content[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        head = json.loads(content[len(MAGIC):HEADER])
        self.n, self.unnamed = head["n"], head["unnamed"]
        parts, at = {}, HEADER
        for name, kind, count in head["sections"]:
            parts[name] = np.frombuffer(content, kind, count, at)
            at += parts[name].nbytes
        self.doc_ids, self.ends = (EliasFano(*head[k], *(parts[f"{k}_{p}"] for p in ("low", "high", "samples")))
                                   for k in ("doc_ids", "ends"))
        self.tokens = parts["tokens"]

    @staticmethod
    def pack(doc_ids: list[int | None], lengths: np.ndarray, tokens: np.ndarray) -> bytes:
        unnamed = sum(x is None for x in doc_ids)
        coded = {"doc_ids": EliasFano.encode(np.array(doc_ids[unnamed:], np.int64)),
                 "ends": EliasFano.encode(np.cumsum(lengths, dtype=np.int64))}
        arrays = {f"{k}_{p}": getattr(c, p) for k, c in coded.items() for p in ("low", "high", "samples")}
        arrays["tokens"] = tokens.astype("<u2") if tokens.max(initial=0) < 1 << 16 else tokens
        head = {"n": len(doc_ids), "unnamed": unnamed, "sections": [(k, a.dtype.str, len(a)) for k, a in arrays.items()],
                **{k: (c.n, c.first, c.low_bits) for k, c in coded.items()}}
        return b"".join([(MAGIC + json.dumps(head).encode()).ljust(HEADER), *(a.tobytes() for a in arrays.values())])

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document, found through the boundaries alone."""
        return self.tokens[self.ends[i - 1] if i else 0:self.ends[i]]


def library_encoder(tokenizer_json: str) -> UnitEncoder:
    """Encodes with the tokenizers library, special tokens' strings being ordinary text. Units
    that start with a space go to the library in long lines, which is faster, and their ids
    are told apart by the lengths of the tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    size = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        together = [i for i, u in enumerate(units) if u[:1] == " " and not u[1:2].isspace() and len(u) > 1]
        alone = sorted(set(range(len(units))).difference(together))
        out: list[bytes] = [b""] * len(units)
        for i, e in zip(alone, tokenizer.encode_batch_fast([units[i] for i in alone], add_special_tokens=False)):
            out[i] = np.array(e.ids, "<u4").tobytes()
        lines = [together[i:i + 500] for i in range(0, len(together), 500)]
        for line, e in zip(lines, tokenizer.encode_batch_fast(["".join([units[i] for i in x]) for x in lines],
                                                              add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = np.cumsum([len(units[i].encode()) for i in line])
            cuts = (np.searchsorted(np.cumsum(size[ids]), ends) + 1).tolist()
            raw = ids.tobytes()
            for i, a, b in zip(line, [0, *cuts], cuts):
                out[i] = raw[4 * a:4 * b]
        return joined(out)

    return UnitEncoder(encode, most=1_000_000)


_encoders: dict[int, UnitEncoder] = {}


def _encoder(tokenizer_json: str) -> UnitEncoder:
    """One for each worker process, so that later tasks find known units."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = library_encoder(tokenizer_json)
    return _encoders[key]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", file_tokens: int = 16_000_000) -> DataFrame:
    """Write the documents' token ids, each followed by ``end_id``, in ascending order of
    ``id_col`` below ``folder`` (any store that both Spark and pyarrow reach), in files of at
    most ``file_tokens`` ids unless one document has more. Returns the manifest: part, file,
    path, n_documents, n_tokens, and start, the number of ids in all files before."""
    spark = docs.sparkSession
    folder = qualified(spark, folder)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), None
        encode, ids, tokens, files = _encoder(vocabulary.value), [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal place, files
            if place is None:
                place = file_system(f"{folder}/files")
                place[0].create_dir(place[1], recursive=True)
            name = f"{part:06d}-{files:04d}-{uuid.uuid4().hex}.tokens"
            flat = np.frombuffer(b"".join(tokens), "<u4")
            with place[0].open_output_stream(f"{place[1]}/{name}") as out:
                out.write(TokenFile.pack(ids, np.array([len(t) // 4 for t in tokens]), flat))
            row = {"part": [part], "file": [files], "path": [f"{folder}/files/{name}"],
                   "n_documents": [len(ids)], "n_tokens": [len(flat)]}
            files += 1
            ids.clear(), tokens.clear()
            return pa.RecordBatch.from_pydict(row)

        held = 0
        for rows in text_slices(batches, "text"):
            coded, bounds = encode(rows.column("text"))
            raw, bounds = coded.tobytes(), (4 * bounds).tolist()
            for doc_id, a, b in zip(rows.column("id").to_pylist(), bounds, bounds[1:]):
                if ids and held + (b - a) // 4 + 1 > file_tokens:
                    yield flush()
                    held = 0
                ids.append(doc_id)
                tokens.append(raw[a:b] + end)
                held += (b - a) // 4 + 1
        if ids:
            yield flush()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(write, "part long, file long, path string, n_documents long, n_tokens long")
     .write.mode("overwrite").parquet(f"{folder}/manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return spark.read.parquet(f"{folder}/manifest").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files that the manifest in ``folder`` names: doc_id, start (ids of
    all documents before it), n_tokens and token_ids, the ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = file_system(row["path"])
                with store.open_input_stream(path) as f:
                    content = TokenFile(f.read())
                ends = content.ends.decode()
                starts = np.concatenate([[0], ends[:-1]])
                doc_ids = [None] * content.unnamed + content.doc_ids.decode().tolist()
                for a in range(0, content.n, 1000):
                    b = min(a + 1000, content.n)
                    flat = content.tokens[starts[a]:ends[b - 1]].astype("<u4").tobytes()
                    cuts = ((np.append(starts[a:b], ends[b - 1]) - starts[a]) * 4).tolist()
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(doc_ids[a:b], pa.int64()), "start": row["start"] + starts[a:b],
                        "n_tokens": (ends - starts)[a:b],
                        "token_ids": pa.array([flat[x:y] for x, y in zip(cuts, cuts[1:])], pa.binary())})

    files = read_manifest(spark, folder).select("path", "start")
    # A file is much to read but a short row: the number keeps adaptive execution from merging tasks.
    return files.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")
