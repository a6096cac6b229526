"""Fuzzy-match names within edit distance 1 without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    concat,
    equal_null,
    exists,
    explode,
    lit,
    sequence,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.contacts import comparable_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pairs import (
    CHUNK_SIZE,
    explode_pairs,
    collect_chunks,
    with_chunk_counts,
)
from tillhouse.operators.series import repartition_for_explode
from tillhouse.operators.versions import is_current
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_source


def similar_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """Find merge candidates: all pairs of current customers whose names are within edit distance 1.

    Matching ignores case and extra spaces but is accent-sensitive. Each pair appears once, with the lower ID first and
    a ``distance`` of 0 or 1.
    """
    current_customers = (
        open_source(spark, source).read("customer_dim").filter(is_current())
    )
    names = (
        current_customers.select(
            "customer_id", comparable_name("customer_name").alias("name")
        )
        .dropna()
        .distinct()
    )
    return find_similar_pairs(names)


def find_similar_pairs(names: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return customer pairs whose ``name`` values differ by at most one insertion, deletion or substitution.

    Only distinct names are compared. Customers are joined back last, in chunks, so that the output pairs for a very
    common name are spread across many tasks.
    """
    customer_chunks = collect_chunks(
        with_chunk_counts(names, ["name"], chunk_size), ["name"], "customer_id"
    )
    customer_chunks = Scratch(names.sparkSession).save(
        customer_chunks.withColumn("digest", xxhash64("name")).drop("chunks")
    )
    other_chunks = customer_chunks.toDF(
        "other_name", "other_chunk", "others", "other_digest"
    )
    candidates = _generate_candidate_pairs(
        repartition_for_explode(
            customer_chunks.select("digest", "name"), "digest"
        ).distinct()
    )
    candidate_chunks = repartition_for_explode(
        lookup_join(customer_chunks, candidates, "digest", "inner"), "digest", "chunk"
    )
    distance = (col("name") != col("other_name")).cast("int")
    chunk_pairs = (
        lookup_join(candidate_chunks, other_chunks, "other_digest", "inner")
        .filter(_is_within_one_edit())
        .withColumn("distance", distance)
    )
    pairs = explode_pairs(
        repartition_for_explode(
            chunk_pairs, "digest", "chunk", "other_digest", "other_chunk"
        )
    )
    min_distances = pairs.groupBy("member", "other").agg(F.min("distance"))
    return min_distances.toDF("customer_id", "other_customer_id", "distance")


def _is_within_one_edit() -> Column:
    """Check for at most one edit by comparing suffixes at the first mismatch. Spark's ``levenshtein`` is quadratic."""

    def suffixes_match(pos: Column) -> Column:
        suffix = substr("name", pos + 1)
        other_suffix = substr("other_name", pos + 1)
        return (
            (suffix == other_suffix)
            | (suffix == substr("other_name", pos))
            | (substr("name", pos) == other_suffix)
        )

    char_matches = zip_with(
        split("name", ""),
        split("other_name", ""),
        lambda left, right: equal_null(left, right),
    )
    return (col("name") == col("other_name")) | exists(
        array(array_position(char_matches, False)), suffixes_match
    )


def _generate_candidate_pairs(names: DataFrame) -> DataFrame:
    """Pair each name's digest with itself and with the digests of names that may be one edit away.

    The blocking keys are the name itself and its single-character deletion variants. Names one edit apart share a
    key, and block size is bounded by the key's length and the alphabet, regardless of data volume.
    """
    # Deduplicate: deleting any character in a run of identical characters yields the same variant.
    variants = _hash_deletion_variants(names).repartition("remainder").distinct()
    # Force a sort-merge join: Spark underestimates the size of the exploded rows and might broadcast them.
    candidates = variants.join(
        variants.toDF("remainder", "other_digest").hint("merge"), "remainder"
    ).drop("remainder")
    self_pairs = names.select("digest", col("digest").alias("other_digest"))
    return (
        candidates.filter(col("digest") != col("other_digest"))
        .unionByName(self_pairs)
        .distinct()
    )


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Return each ``digest`` with a hash of its name and of every single-character deletion variant.

    The hash combines a string's length and its trigrams. A deletion changes only the surrounding trigrams, so hashing
    all variants takes linear time in the length of the name.
    """

    def hash_trigram(pos: Column, *offsets: int) -> Column:
        return xxhash64(*[col("letters")[pos + offset] for offset in offsets])

    padding = lit(["", ""])
    length = col("length")
    deletion_pos = col("gap")
    tokenized = names.withColumns(
        {
            "letters": concat(padding, split("name", ""), padding),
            "length": F.length("name"),
        }
    )
    starts = sequence(lit(0), length + 1)
    zero = lit(0).cast("long")
    name_hash = aggregate(
        starts, zero, lambda acc, start: acc.bitwiseXOR(hash_trigram(start, 0, 1, 2))
    )
    hashed = tokenized.withColumn("whole", name_hash)
    deletion_hash = col("whole")
    for offsets in [(-2, -1, 0), (-1, 0, 1), (0, 1, 2), (-2, -1, 1), (-1, 1, 2)]:
        deletion_hash = deletion_hash.bitwiseXOR(hash_trigram(deletion_pos, *offsets))
    # Position 1 falls in the padding and represents the unmodified name.
    variant_hash = when(deletion_pos == 1, xxhash64("whole", length)).otherwise(
        xxhash64(deletion_hash, length - 1)
    )
    deletions = hashed.withColumn("gap", explode(sequence(lit(1), length + 1)))
    return deletions.select(variant_hash.alias("remainder"), "digest")
