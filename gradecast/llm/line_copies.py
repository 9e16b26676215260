"""Find near duplicates among documents that share lines, using only DataFrame functions.

Line deduplication reduces a near duplicate to its edited lines, which no longer resemble the
original. Each document is therefore compared with the sources of its duplicate lines before any
lines are removed.
"""

from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    col,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from gradecast.llm.line_dedup import find_line_sources
from gradecast.llm.support.documents import DOCUMENT_KEY, select_key_and_text
from gradecast.llm.support.workspace import workspace
from gradecast.operators.joins import broadcast_if_few, skew_join
from gradecast.storage import checkpoint


def find_source_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id` and `text_hash` for documents that are near duplicates of a line source.

    Candidate pairs come from `find_line_sources`. Shingles and `threshold` are defined as in
    `find_jaccard_components`. A document has at most one source per line, so the number of pairs is
    linear in corpus size, regardless of how many documents share a line.
    """
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)

    def meets_threshold(intersection_size: Column) -> Column:
        union_size = col("document_size") + col("source_size") - intersection_size
        return (
            intersection_size.cast("long") * threshold_ratio.denominator
            >= union_size * threshold_ratio.numerator
        )

    with workspace(documents.sparkSession) as checkpoint_fn:

        def build_shingle_sets(pairs: DataFrame) -> DataFrame:
            doc_keys = pairs.select(explode(array("document", "source")).alias("key"))
            texts = select_key_and_text(documents).select(
                struct(*DOCUMENT_KEY).alias("key"), "text"
            )
            candidates = texts.join(
                broadcast_if_few(checkpoint_fn(doc_keys.distinct())), "key", "left_semi"
            )
            return candidates.select("key", _shingle_hashes(width).alias("set"))

        pairs = checkpoint_fn(find_line_sources(documents, checkpoint_fn))
        set_sizes = build_shingle_sets(pairs).select(
            "key", array_size("set").cast("long").alias("size")
        )
        pairs = _join_pair_attribute(pairs, checkpoint_fn(set_sizes.distinct()), "size")
        pairs = checkpoint_fn(
            pairs.filter(meets_threshold(least("document_size", "source_size")))
        )
        pairs = _join_pair_attribute(
            pairs,
            checkpoint_fn(build_shingle_sets(pairs).dropDuplicates(["key"])),
            "set",
        )
        intersection_size = array_size(array_intersect("document_set", "source_set"))
        similar_pairs = pairs.filter(exists(array(intersection_size), meets_threshold))
        return checkpoint(similar_pairs.select("document.*").distinct())


def _join_pair_attribute(
    pairs: DataFrame, attributes: DataFrame, name: str
) -> DataFrame:
    """Join attribute `name` to both sides of each pair as `document_<name>` and `source_<name>`."""
    for side in ("document", "source"):
        pairs = skew_join(pairs, attributes.toDF(side, f"{side}_{name}"), [side])
    return pairs


def _shingle_hashes(width: int) -> Column:
    """Hash the distinct `width`-word shingles in `text`. A shorter text yields a single shingle."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(array_size(words) - width + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(F.slice(words, start, width)))

    normalised = translate(
        "text", f"{ascii_uppercase}\t\n\x0b\x0c\r", ascii_lowercase + 5 * " "
    )
    words = transform(
        array_remove(split(normalised, " "), ""), lambda word: xxhash64(word)
    )
    # Bind the words to a lambda argument so the text is tokenised once, not once per shingle.
    return array_distinct(get(transform(array(words), hash_shingles), 0))
