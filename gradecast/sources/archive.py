"""Restore exports from an archive table that holds one file per row."""

import uuid
from collections.abc import Iterator
from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from gradecast import storage

# The `id_pattern` that extracts the original file ID from a restored file's name.
ARCHIVE_ID_PATTERN = r"^(-?\d+)\.csv$"


def unpack_archive(archive_df: DataFrame, output_dir: str) -> str:
    """Write each `content` to `<output_dir>/<file_id>.csv` and return `output_dir`.

    Executors write the files byte for byte to any file system that `pyarrow.fs` supports. A file
    becomes visible only once complete, so tasks can be retried and a stream can watch the
    directory. Fails if `output_dir` is a local directory that the executors don't share.
    """
    spark = archive_df.sparkSession
    with storage.staging_folder(spark, inside=output_dir) as staging_dir:
        staging_uri = storage.make_folder(spark, staging_dir)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, staging_path = FileSystem.from_uri(staging_uri)
            if file_system.get_file_info(staging_path).type != FileType.Directory:
                raise FileNotFoundError(
                    f"The executors don't share the folder {output_dir}"
                )
            for batch in batches:
                for file_id, content in zip(
                    batch["file_id"], batch["content"], strict=True
                ):
                    temp_path = f"{staging_path}/{uuid.uuid4().hex}"
                    with file_system.open_output_stream(temp_path) as stream:
                        stream.write(content.as_buffer())
                    file_system.move(
                        temp_path, f"{dirname(staging_path)}/{file_id.as_py()}.csv"
                    )
                yield batch.select(["file_id"])

        archive_df.select("file_id", "content").mapInArrow(
            write_files, "file_id bigint"
        ).count()
    return output_dir
