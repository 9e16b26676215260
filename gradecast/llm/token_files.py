"""Write a corpus as seekable shards of token ids, and read back all or selected documents.

The output folder contains the shards and a Parquet `catalogue` with one row per shard. Each task
attempt uses unique file names, and a shard is committed only once the catalogue lists it, so
executor loss cannot corrupt or duplicate a document. Executors access the folder via `pyarrow.fs`.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from gradecast.llm.support.documents import select_id_and_text
from gradecast.llm.support.encoding import Encoder
from gradecast.llm.support.tasks import (
    CachedBroadcast,
    lengths_to_offsets,
    run_bounds,
    rebatch_by_text_size,
)
from gradecast.llm.support.words import TextBatch
from gradecast.llm.support.workspace import workspace
from gradecast.llm.token_shards import ShardReader, ShardWriter
from gradecast.operators.frames import repartition_for_explode
from gradecast.operators.ordering import with_running_total
from gradecast.storage import make_folder

_MAX_SHARD_DOCUMENTS = 1 << 19
_TOKENS_PER_BATCH = 1 << 20
_SHARD_METADATA_FIELDS = (
    "part",
    "number",
    "first_id",
    "last_id",
    "n_documents",
    "n_tokens",
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_bytes: int = 1 << 17,
    shard_tokens: int = 1 << 27,
) -> None:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    Token ids take two bytes if the vocabulary fits, and four otherwise. A shard is closed after the
    document that brings it to `shard_tokens`. Fails if the folder already contains a catalogue.

    A null or empty text is written as just `end_id`, and a long text is never split across frames.
    Null `doc_id`s sort first. Rows with duplicate ids are all written, ordered by text hash. Empty
    input produces an empty catalogue.
    """
    spark = documents.sparkSession
    folder_uri = make_folder(spark, folder)
    encoder = CachedBroadcast(spark, Encoder(tokenizer_path))

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in rebatch_by_text_size(batches):
            token_ids, offsets = encoder.value.encode(
                TextBatch.of(batch["text"]), end_id
            )
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        id_bytes = 2 if max(encoder.value.vocabulary_size - 1, end_id) < 1 << 16 else 4
        schema = pa.schema(
            {"file": pa.string(), **dict.fromkeys(_SHARD_METADATA_FIELDS, pa.int64())}
        )
        partition_id = TaskContext.get().partitionId()
        encoded_docs = encode_documents(batches)
        for shard_idx, first_doc in enumerate(encoded_docs):
            file_name = (
                f"tokens-{partition_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex[:12]}.zst"
            )
            with file_system.open_output_stream(
                f"{root}/{file_name}", compression=None
            ) as stream:
                writer = ShardWriter(stream, id_bytes, frame_bytes)
                shard = _fill_shard(
                    writer, chain([first_doc], encoded_docs), shard_tokens
                )
            shard |= {"file": file_name, "part": partition_id, "number": shard_idx}
            yield pa.RecordBatch.from_pylist([shard], schema)

    # The text hash and source partition let range partitioning split up rows that share an id.
    sorted_df = (
        select_id_and_text(documents, spark_partition_id().alias("origin"))
        .repartitionByRange("doc_id", xxhash64("text"), "origin")
        .sortWithinPartitions("doc_id", xxhash64("text"))
    )
    with workspace(spark) as checkpoint:
        metadata_schema = ", ".join(
            ["file string", *(f"{name} long" for name in _SHARD_METADATA_FIELDS)]
        )
        shards_df = checkpoint(
            sorted_df.drop("origin").mapInArrow(write_partition, metadata_schema)
        )
        catalogue_df = with_running_total(
            shards_df, [], ["part", "number"], col("n_tokens")
        )
        catalogue_df = catalogue_df.select(
            *shards_df.columns, col("total_before").alias("start")
        )
        catalogue_df.write.parquet(f"{folder}/catalogue")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `token_ids` for each stored document.

    `start` is the document's global token offset, and `token_ids` holds little-endian unsigned
    32-bit ids. If `doc_ids` is given, shards are pruned by id range and only frames containing
    those documents are decompressed. A frame checksum mismatch fails the job.
    """
    catalogue_df = spark.read.parquet(f"{folder}/catalogue")
    folder_uri = make_folder(spark, folder)
    requested_ids = None if doc_ids is None else np.sort(np.fromiter(doc_ids, np.int64))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_ids(shard, requested_ids):
                with file_system.open_input_file(f"{root}/{shard['file']}") as stream:
                    yield from _documents(
                        ShardReader(stream), shard["start"], requested_ids
                    )

    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return repartition_for_explode(catalogue_df).mapInArrow(read_partition, schema)


def _fill_shard(writer: ShardWriter, documents: Iterator, shard_tokens: int) -> dict:
    """Write documents until the shard is full or the input ends, and return the shard metadata."""
    shard = {"first_id": None, "n_documents": 0, "n_tokens": 0}
    for doc_id, token_ids in documents:
        writer.add(doc_id, token_ids)
        shard["first_id"] = doc_id if shard["first_id"] is None else shard["first_id"]
        shard["last_id"] = doc_id
        shard["n_documents"] += 1
        shard["n_tokens"] += len(token_ids)
        if (
            shard["n_tokens"] >= shard_tokens
            or shard["n_documents"] >= _MAX_SHARD_DOCUMENTS
        ):
            break
    writer.finish()
    return shard


def _may_contain_ids(shard: dict, sorted_ids: np.ndarray) -> bool:
    if shard["last_id"] is None:
        return False
    return sorted_ids.searchsorted(shard["first_id"]) < sorted_ids.searchsorted(
        shard["last_id"], "right"
    )


def _documents(
    reader: ShardReader, shard_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    index = reader.documents
    positions = np.arange(len(index))
    if requested_ids is not None:
        positions = positions[index["has_id"] & np.isin(index["doc_id"], requested_ids)]
    token_offsets = lengths_to_offsets(index["n_tokens"][positions])[:-1]
    for start, end in run_bounds(token_offsets // _TOKENS_PER_BATCH):
        batch_positions = positions[start:end]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"][batch_positions],
                    mask=~index["has_id"][batch_positions],
                ),
                "start": shard_offset + reader.starts[batch_positions],
                "n_tokens": index["n_tokens"][batch_positions],
                "token_ids": [
                    token_ids.astype("<u4").tobytes()
                    for token_ids in reader.read(batch_positions)
                ],
            }
        )
