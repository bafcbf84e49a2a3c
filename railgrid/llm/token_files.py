"""Token-id files: one concatenated id array per segment, with Elias-Fano document boundaries.

A folder holds segments in ascending doc_id order. Each is a row of a Parquet
file, so that Spark's writers commit it and a lost executor leaves no half
file: ``ids`` is the plain little-endian id array, and ``low``, ``high`` and
``samples`` give the offset at which each document ends. Ids take two bytes
where the vocabulary allows it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railgrid.llm.blocks import text_blocks
from railgrid.llm.chunks import CHUNK_BLOCK_BYTES, PieceEncoder, encode_block
from railgrid.llm.elias_fano import EliasFano
from railgrid.llm.mixing import running_sums
from railgrid.sources.store import new_store

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Appended to every document.
END_ID = 2

SEGMENT = (
    "segment string, first_doc_id long, n_docs long, n_tokens long, id_bytes int, doc_ids binary, doc_id_nulls binary, "
    "width int, low binary, high binary, samples binary, ids binary"
)
BOUNDARIES = ("width", "low", "high", "samples")


@lru_cache(maxsize=2)
def chunk_encoder(vocabulary: str) -> tuple[PieceEncoder, int]:
    """An encoder that uses the tokenizers library, and the bytes that an id takes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> list[bytes]:
        coded = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(c.ids, np.uint32).tobytes() for c in coded]

    return PieceEncoder(encode), 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file of a tokenizer folder (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def segments_of(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encodes sorted documents (segment, doc_id, text) into SEGMENT rows, one for each block of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, id_bytes = chunk_encoder(vocabulary)
        number = 0
        for block in text_blocks(batches, most=CHUNK_BLOCK_BYTES):
            ids, first = encode_block(block, encode)
            ends = first[1:] + np.arange(1, len(first))
            tokens = np.full(len(ids) + len(first) - 1, END_ID, np.uint16 if id_bytes == 2 else np.uint32)
            inside = np.ones(len(tokens), bool)
            inside[ends - 1] = False
            tokens[inside] = ids
            doc_ids = block.rows.column("doc_id")
            offsets = EliasFano.of(ends)
            number += 1
            row = {
                "segment": f"{block.rows.column('part')[0].as_py():09d}-{number:09d}",
                "first_doc_id": doc_ids[0].as_py(),
                "n_docs": len(doc_ids),
                "n_tokens": len(tokens),
                "id_bytes": id_bytes,
                "doc_ids": doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
                "doc_id_nulls": np.packbits(doc_ids.is_null().to_numpy(zero_copy_only=False)).tobytes(),
                **{name: getattr(offsets, name) for name in BOUNDARIES},
                "ids": tokens.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

    return run


ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
SEGMENT_ARROW = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in SEGMENT.split(", "))])


def write_token_files(docs: DataFrame, folder: str, vocabulary: str) -> None:
    """Encode all texts and write their ids to ``folder`` in ascending doc_id order, null ids last.

    Null text is empty: such a document has the end id alone. An empty table
    writes a folder without segments.
    """
    order = F.col("doc_id").asc_nulls_last()
    sorted_docs = docs.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order)
    numbered = sorted_docs.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    numbered.mapInArrow(segments_of(vocabulary), SEGMENT).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from its segment.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                ends = EliasFano(row["n_docs"], *(row[name] for name in BOUNDARIES)).numbers()
                starts = np.append(0, ends[:-1])
                nulls = np.unpackbits(np.frombuffer(row["doc_id_nulls"], np.uint8))[: row["n_docs"]].astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["segment"]] * row["n_docs"]),
                        pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=nulls),
                        pa.array(starts),
                        pa.array(ends - starts),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    ],
                    names=["segment", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    segments = spark.read.parquet(folder)
    read = segments.mapInArrow(run, "segment string, doc_id long, inside long, n_tokens long, ids_crc32 long")
    before = running_sums(segments.select("segment", "n_tokens"), [], ["segment"], {"before": "n_tokens"}).drop("n_tokens")
    return read.join(before, "segment").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids as token files, and return where each lies, with a checksum."""
    folder = new_store(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, read_vocabulary())
    return read_token_files(spark, folder)
