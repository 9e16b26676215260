import io
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException

from gradecast.llm.token_files import read_token_files, write_token_files
from gradecast.llm.token_shards import CorruptShardError, ShardReader, ShardWriter
from tests.llm.corpus import frame, make_edge_case_rows, generate_text, to_sorted_tuples

ROWS = make_edge_case_rows() + [
    (100 + seed, generate_text(seed, 40)) for seed in range(150)
]


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("token files")
    write_token_files(
        frame(spark, ROWS), str(path), tokenizer, 2, 512, shard_tokens=3_000
    )
    return path


def unpack_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def test_round_trip_is_ordered_by_doc_id(spark, folder, library_ids):
    stored = read_token_files(spark, str(folder)).orderBy("start").collect()
    expected = to_sorted_tuples(
        [(doc_id, [*library_ids(text), 2]) for doc_id, text in ROWS]
    )
    assert (
        to_sorted_tuples([(row.doc_id, unpack_token_ids(row)) for row in stored])
        == expected
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]


def test_standard_zstd_decoder_reads_raw_token_ids(spark, folder):
    shards = sorted(folder.glob("*.zst"))
    compressed = b"".join(path.read_bytes() for path in shards)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    stored = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert len(shards) > 3
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        i for row in stored for i in unpack_token_ids(row)
    ]


def test_read_filters_by_doc_id_and_ignores_orphaned_shards(spark, folder):
    all_rows = read_token_files(spark, str(folder)).collect()
    (folder / "tokens-000000-0000-abandoned.zst").touch()
    filtered_rows = read_token_files(spark, str(folder), [0, 4, 170, 999]).collect()
    assert sorted(filtered_rows) == sorted(
        row for row in all_rows if row.doc_id in (4, 170)
    )


def test_does_not_overwrite_committed_output(spark, folder, tokenizer):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(frame(spark, []), str(folder), tokenizer, 2)


def test_token_ids_exceeding_uint16(spark, tokenizer, tmp_path):
    write_token_files(frame(spark, [(1, "")]), str(tmp_path), tokenizer, end_id=70_000)
    assert unpack_token_ids(read_token_files(spark, str(tmp_path)).first()) == [70_000]


def test_empty_table(spark, tokenizer, tmp_path):
    write_token_files(frame(spark, []), str(tmp_path), tokenizer, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0


@pytest.fixture
def shard():
    """Return the bytes of a shard with ten documents, one per zstd frame."""
    stream = io.BytesIO()
    writer = ShardWriter(stream, id_bytes=2, frame_bytes=100)
    for doc_id in range(10):
        writer.add(doc_id, np.arange(50) * doc_id)
    writer.finish()
    return bytearray(stream.getvalue())


@pytest.mark.parametrize("place", [12, -9 - 11 * 12 + 8], ids=["frame", "seek table"])
def test_corrupt_frame_raises_only_when_read(shard, place):
    # Flip one bit to corrupt the first frame or its checksum.
    shard[place] ^= 1
    reader = ShardReader(io.BytesIO(shard))
    assert next(reader.read(np.array([3]))).tolist() == list(range(0, 150, 3))
    with pytest.raises(CorruptShardError):
        next(reader.read(np.array([0])))


@pytest.mark.parametrize("length", [0, 200])
def test_truncated_shard_raises(shard, length):
    with pytest.raises(CorruptShardError):
        ShardReader(io.BytesIO(shard[:length]))
