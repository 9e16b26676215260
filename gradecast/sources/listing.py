"""List and order CSV exports. The listing stays in a DataFrame regardless of its size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from gradecast import storage
from gradecast.operators.joins import skew_join
from gradecast.operators.ordering import with_running_total


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` and `size` of each non-hidden `.csv` file at `path`.

    `path` may be a single file or a directory, which is listed non-recursively. Fails if it does
    not exist.
    """
    storage.require_path(spark, path)
    files = spark.read.format("binaryFile").load(path, pathGlobFilter="*.csv")
    sizes = files.select(
        decode_file_name("_metadata.file_name"), col("length").alias("size")
    )
    # The scan skips empty files, so take the names from its file index. They stay in the JVM.
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    file_uris = array_seq.unsafeWrapArray(files._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    index_df = DataFrame(
        spark._jsparkSession.createDataset(file_uris, encoder).toDF(), spark
    )
    names = index_df.select(
        decode_file_name(substring_index("value", "/", -1)), lit(0).alias("size")
    )
    return sizes.union(names).groupBy("file_name").agg(F.max("size").alias("size"))


def decode_file_name(name: Column | str) -> Column:
    """Decode a URI-encoded name into the on-disk `file_name`."""
    return url_decode(replace(name, lit("+"), lit("%2B"))).alias("file_name")


def assign_sequential_file_ids(files: DataFrame) -> DataFrame:
    """Add a 1-based `file_id` in natural sort order of file names, and a null `name_fault`."""
    padded_name = regexp_replace("file_name", r"(\d+)", "0" * 20 + "$1")
    sort_key = regexp_replace(padded_name, r"(?<!\d)0*(\d{20,})", "$1")
    keyed_df = storage.checkpoint(files.withColumn("natural", sort_key))
    ranked_df = with_running_total(keyed_df, [], ["natural", "file_name"], lit(1))
    no_error = lit(None).cast("string").alias("name_fault")
    return ranked_df.select(
        *files.columns, (col("total_before") + 1).alias("file_id"), no_error
    )


def extract_file_ids(
    files: DataFrame, id_pattern: str, existing_ids: DataFrame | None = None
) -> DataFrame:
    """Extract `file_id` from each file name using the first capture group of `id_pattern`.

    A file gets a `name_fault` instead if no numeric ID is found, if the ID is in `existing_ids`,
    or if it duplicates the ID of a file whose name sorts earlier.
    """
    parsed_id = regexp_extract("file_name", id_pattern, 1).try_cast("long")
    files = files.withColumn("file_id", parsed_id)
    candidates = files.select("file_id", "file_name")
    if existing_ids is not None:
        candidates = candidates.union(existing_ids.select("file_id", lit("")))
    first_file_per_id = candidates.groupBy("file_id").agg(
        F.min("file_name").alias("owner")
    )
    error = when(isnull("file_id"), "no_file_id")
    error = error.when(col("file_name") != col("owner"), "repeated_file_id")
    output_cols = {"file_id": when(error.isNull(), col("file_id")), "name_fault": error}
    return (
        skew_join(files, first_file_per_id, ["file_id"])
        .withColumns(output_cols)
        .drop("owner")
    )
