"""Corpus operators configured with production settings, run on a directory of Parquet tables.

Every query takes `(spark, data_dir)`. The tables are `documents`, `embeddings`, `labels` and
`benchmark`. Constants ending in `_SQL` are independent reference implementations in DuckDB SQL.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, regexp_replace, sha2

from gradecast.llm.crf import LinearChainCRF
from gradecast.llm.decontamination import flag_contaminated_documents
from gradecast.llm.embedding_dedup import find_embedding_duplicates
from gradecast.llm.jaccard_join import find_jaccard_components
from gradecast.llm.language_model import score_documents
from gradecast.llm.line_dedup import dedup_lines
from gradecast.llm.packing import pack_documents, explode_pieces
from gradecast.llm.quality import fit_quality_model, quality_score
from gradecast.llm.substring_dedup import remove_repeated_spans
from gradecast.llm.support.encoding import resolve_tokenizer_path
from gradecast.llm.support.workspace import SMALL_ARROW_BATCH_CONF
from gradecast.llm.token_counts import count_tokens
from gradecast.llm.token_files import read_token_files, write_token_files
from gradecast.storage import new_work_folder

TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.3

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table and configure the session to use small Arrow batches for text data."""
    spark.conf.set(*SMALL_ARROW_BATCH_CONF)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_jaccard_components(read_table(spark, data_dir), width=4, threshold=0.85)


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_TEXT_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id
FROM reached GROUP BY doc_id
"""


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.9, keeping the first per cluster."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen earlier in the corpus, regardless of their length or surrounding lines."""
    return dedup_lines(read_table(spark, data_dir), min_lines=1)


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
),
trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
),
copied AS (
    SELECT *, if(
        content = '', NULL, row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
    ) AS is_copy
    FROM trimmed
),
marked AS (
    SELECT *, (
        last_value(is_copy IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number)
        AND last_value(is_copy IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number DESC)
    ) IS TRUE AS removed
    FROM copied
)
SELECT doc_id, count(number) AS n_lines, count(*) FILTER (removed) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), min(text[:0])) AS text
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> LinearChainCRF:
    """Train the line-level quality model, excluding the labels of the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~_is_in_fold(0, 5)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (0 to 1), thresholded prediction and holdout flag."""
    documents = read_table(spark, data_dir)
    score = quality_score(train_quality_model(spark, documents, data_dir))
    scored = documents.select(
        "doc_id", _is_in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and locate each one's closest match."""
    return flag_contaminated_documents(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_span_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 35+ words; return word counts and a digest of the remaining text."""
    trimmed = btrim("text", lit(" \t\n\x0b\x0c\r"))
    single_spaced = regexp_replace(trimmed, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return remove_repeated_spans(read_table(spark, data_dir), min_words=35).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


REPEATED_SPAN_DIGESTS_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        unnest(list_transform(
            range(1, len(words) - 33), lambda i: array_to_string(words[i:i + 34], ' ')
        )) AS run
    FROM split
),
counted AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM placed),
marked AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    scores, _ = score_documents(
        read_table(spark, data_dir), ~_is_in_fold(2, 7), order=3
    )
    return scores.select(
        "doc_id", (~col("trained_on")).alias("held_out"), *scores.columns[2:]
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset and checksum."""
    output_dir = new_work_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    sequences = pack_documents(
        read_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER), end_id=1
    )
    return explode_pieces(sequences).drop("token_ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging those over 1,024 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > 1024)
