"""Binary token id files that give training jobs random access by document.

A folder holds one ``.tokens`` file per range of document ids, and a ``manifest`` table that lists
the files with their offsets in the global token stream. A file consists of

1. the token ids of all its documents, as little-endian unsigned integers of 2 or 4 bytes;
2. the document offsets into that array, Elias-Fano encoded;
3. the document ids relative to the first one, also Elias-Fano encoded;
4. a fixed-size footer.

The index takes about two bytes per document, compared with sixteen for 64-bit integer arrays.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dialtally.files import HadoopPath
from dialtally.llm import elias_fano
from dialtally.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    slice_by_budget,
)
from dialtally.llm.storage import (
    create_output_folder,
    open_file,
    publishing,
    task_file_name,
)
from dialtally.llm.tasks import (
    Batches,
    OutputSchema,
    iter_blocks,
    ship_library,
    prepare_task_input,
)
from dialtally.llm.text_encoder import TextEncoder

_MAGIC = b"TOKENS01"
# First document id, byte sizes of the two encoded sequences, bytes per token id, and magic bytes.
_FOOTER = struct.Struct("<qQQB8s")
_MANIFEST_SCHEMA = "file STRING, first_doc_id BIGINT, last_doc_id BIGINT, documents BIGINT, tokens BIGINT"
_READ_DOCUMENTS, _READ_TOKENS = 2**13, 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    tasks: int | None = None,
    file_tokens: int = 2**28,
    file_documents: int = 2**20,
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    The folder must be empty or absent, and shared by all executors. Returns the manifest, which is
    written last. Rows are range-partitioned by id into ``tasks`` partitions, by default the shuffle
    partition count. To bound memory, a task rolls over to a new file after the block of texts that
    reaches ``file_tokens`` or ``file_documents``.

    A null or empty text produces only ``end_id``. Rows with duplicate ids are all written, ordered
    by text. Rows with a null id cannot be ordered and are dropped.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    token_dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    end_bytes = np.uint32(end_id).tobytes()
    definition_bc = spark.sparkContext.broadcast(definition)
    schema = OutputSchema(_MANIFEST_SCHEMA)
    folder = create_output_folder(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        blocks = iter_blocks(batches)
        for file_idx, first_block in enumerate(blocks):
            encoder, name = _get_cached_encoder(definition_bc.value), task_file_name(
                f"-{file_idx:06d}.tokens"
            )
            doc_ids, lengths, n_tokens = [], [], 0
            with publishing(folder, name) as stream:
                for block in chain([first_block], blocks):
                    texts = block["text"].to_pylist()
                    encoded = [
                        doc_bytes + end_bytes
                        for doc_bytes in encoder.encode_block(texts)
                    ]
                    token_ids = np.frombuffer(b"".join(encoded), np.uint32)
                    stream.write(token_ids.astype(token_dtype).tobytes())
                    doc_ids += block["doc_id"].to_pylist()
                    lengths += [len(doc_bytes) // 4 for doc_bytes in encoded]
                    n_tokens += len(token_ids)
                    if n_tokens >= file_tokens or len(doc_ids) >= file_documents:
                        break
                stream.write(
                    _index(
                        np.array(doc_ids),
                        lengths_to_offsets(lengths),
                        token_dtype.itemsize,
                    )
                )
            yield schema.batch(
                [name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [n_tokens]
            )

    input_df = prepare_task_input(docs).where("doc_id IS NOT NULL").drop("kept")
    partition_args = (tasks, "doc_id") if tasks else ("doc_id",)
    sorted_df = input_df.repartitionByRange(*partition_args).sortWithinPartitions(
        "doc_id", "text"
    )
    # This unpartitioned window only processes one row per file.
    start_offset = F.sum("tokens").over(Window.orderBy("first_doc_id", "file")) - F.col(
        "tokens"
    )
    manifest = sorted_df.mapInArrow(write_partition, schema.spark).withColumn(
        "start", start_offset
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    The ids are an array, or with ``packed`` the bytes of little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    folder = HadoopPath(spark, folder).resolved()
    id_column = "ids BINARY" if packed else "ids ARRAY<INT>"
    schema = OutputSchema(f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, {id_column}")

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as source:
                for doc_ids, offsets, ids in TokenFile(source).scan():
                    rel_offsets = offsets - offsets[0]
                    id_array = (
                        to_binary_array(ids, 4 * rel_offsets)
                        if packed
                        else to_list_array(ids, rel_offsets)
                    )
                    yield schema.batch(
                        doc_ids,
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        id_array,
                    )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema.spark
    )


class TokenFile:
    """Reader for an open ``.tokens`` file. Only the encoded index is held in memory."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self._first_id, bounds_bytes, id_bytes, self._width, _ = _FOOTER.unpack(footer)
        index = source.read_at(
            bounds_bytes + id_bytes, footer_offset - bounds_bytes - id_bytes
        )
        self._source = source
        self._bounds = elias_fano.EliasFano(index[:bounds_bytes])
        self._id_offsets = elias_fano.EliasFano(index[bounds_bytes:])

    def document(self, doc_id: int) -> np.ndarray:
        """Fetch the token ids of the first document with this id in a single read."""
        offset = doc_id - self._first_id
        index = bisect_left(self._id_offsets, offset)
        if index == len(self._id_offsets) or self._id_offsets[index] != offset:
            raise KeyError(doc_id)
        return self._tokens(self._bounds[index], self._bounds[index + 1])

    def scan(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all documents in bounded batches of (document ids, token offsets, token ids)."""
        for low in range(0, len(self._id_offsets), _READ_DOCUMENTS):
            high = min(low + _READ_DOCUMENTS, len(self._id_offsets))
            doc_ids = self._id_offsets.values(low, high).view(np.int64) + self._first_id
            offsets = self._bounds.values(low, high + 1).view(np.int64)
            for start, stop in slice_by_budget(np.diff(offsets), _READ_TOKENS):
                tokens = self._tokens(offsets[start], offsets[stop])
                yield doc_ids[start:stop], offsets[start : stop + 1], tokens

    def _tokens(self, start: int, stop: int) -> np.ndarray:
        data = self._source.read_at((stop - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}").astype("<u4")


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Return an encoder that successive tasks in a process reuse, along with its word cache."""
    return TextEncoder(definition)


def _index(doc_ids: np.ndarray, offsets: np.ndarray, width: int) -> bytes:
    """Serialize the index and footer that follow the token ids in a file."""
    encoded = elias_fano.pack(offsets), elias_fano.pack(
        (doc_ids - doc_ids[0]).view(np.uint64)
    )
    return b"".join(encoded) + _FOOTER.pack(
        doc_ids[0], *map(len, encoded), width, _MAGIC
    )
