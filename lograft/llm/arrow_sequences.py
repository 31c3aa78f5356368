"""Token ids as equal-length sequences in Arrow files.

Documents are encoded in ascending doc_id order, each closed by an end id,
and laid end to end into sequences of one length.  Every task writes one
Arrow IPC file: record batches with the fixed-size lists ``ids`` and ``mask``
(false where the last sequence is padded).  Fixed-size lists keep their values in one
plain buffer, so any sequence of a memory-mapped file is read in place.  A
second file beside it lists the documents with their positions.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.llm.common import partitions, read_documents
from lograft.llm.tokens import shared_encoder, space_parts, tokenizer_file
from lograft.session import materialize, ship_package, work_dir

BATCH_SEQUENCES = 256
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, local or shared, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def sequence_schema(dtype: str, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length)),
                      ("mask", pa.list_(pa.bool_(), length))])


def write_stream(documents: Iterable[tuple[int, bytes]], path: str, dtype: str, length: int, pad: int) -> tuple[int, int]:
    """Write packed ids of ``documents`` as sequences; returns the numbers of documents and ids."""
    schema = sequence_schema(dtype, length)
    size = np.dtype(dtype).itemsize
    whole = BATCH_SEQUENCES * length * size
    total, count, held, index = 0, 0, bytearray(), []

    def batch(data: bytes, real: int) -> pa.RecordBatch:
        ids = np.frombuffer(data, dtype)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), length)
                 for values in (ids, np.arange(len(ids)) < real)]
        return pa.RecordBatch.from_arrays(lists, schema=schema)

    store, target = _open(path)
    with (store.open_output_stream(target) as out, pa.ipc.new_file(out, schema) as sequences,
          store.open_output_stream(f"{target}.documents") as beside, pa.ipc.new_file(beside, DOCUMENTS) as listing):
        def list_documents() -> None:
            listing.write_batch(pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*index)],
                                                           schema=DOCUMENTS))
            index.clear()

        for doc_id, ids in documents:
            index.append((doc_id, total, len(ids) // size))
            count, total = count + 1, total + len(ids) // size
            held += ids
            while len(held) >= whole:
                sequences.write_batch(batch(bytes(held[:whole]), whole))
                del held[:whole]
            if len(index) >= 10_000:
                list_documents()
        if held:
            real = len(held) // size
            held += np.full(-real % length, pad, dtype).tobytes()
            sequences.write_batch(batch(bytes(held), real))
        if index:
            list_documents()
    return count, total


class SequenceFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        store, target = _open(path)
        source = pa.memory_map(target) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(target)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.documents = pa.ipc.open_file(store.open_input_file(f"{target}.documents"))

    def ids(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, as views into the file, one per record batch that they touch."""
        size = BATCH_SEQUENCES * self.length
        while count:
            number, offset = divmod(start, size)
            values = self.reader.get_batch(number).column("ids").flatten().to_numpy()[offset:offset + count]
            yield values
            start, count = start + len(values), count - len(values)


def write_sequences(docs: DataFrame, folder: str, tokenizer_path: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Write ``docs`` (doc_id, text) as sequence files below ``folder``, which all executors must share.

    Returns one row per file: path, part (order of the files), n_documents,
    n_tokens and start (ids in all files before it).  The rows are stored, so
    a file left by a task that was run again is never listed.  NULL and empty
    texts are one end id; NULL ids come first; rows with equal ids are ordered
    by text.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    dtype = "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"
    end = np.array([end_id], dtype).tobytes()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = shared_encoder(tokenizer_json, dtype).__getitem__
        encoded = ((None if pd.isna(doc_id) else int(doc_id), b"".join(map(ids, space_parts(text))) + end)
                   for frame in frames for doc_id, text in zip(frame.doc_id, frame.text))
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        count, total = write_stream(encoded, path, dtype, length, end_id)
        yield pd.DataFrame({"path": [path], "part": part, "n_documents": count, "n_tokens": total})

    store, target = _open(folder)
    store.create_dir(target)
    ordered = (docs.select("doc_id", "text").repartitionByRange(partitions(spark), "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    files = materialize(ordered.mapInPandas(write, "path string, part int, n_documents long, n_tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents_back(files: DataFrame) -> DataFrame:
    """Per document of the files of ``write_sequences``: doc_id, start, n_tokens, ids_crc32.

    ``ids_crc32`` is the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                file = SequenceFile(row.path)
                for i in range(file.documents.num_record_batches):
                    found = file.documents.get_batch(i).to_pandas(integer_object_nulls=True)
                    sums = []
                    for start, count in zip(found.start, found.n_tokens):
                        crc = 0
                        for ids in file.ids(start, count):
                            crc = zlib.crc32(ids.astype("<u4"), crc)
                        sums.append(crc)
                    found["start"] += row.start
                    yield found.assign(ids_crc32=np.array(sums, np.int64))

    spark = files.sparkSession
    return (files.repartition(partitions(spark), "path")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as Arrow sequences of 1,024 ids and read each document back."""
    files = write_sequences(read_documents(spark, data_dir), work_dir(spark, "sequences"),
                            tokenizer_file("word_bpe_49k.json"))
    return read_documents_back(files)
