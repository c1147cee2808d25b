"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the ascending list of the k smallest distinct shingle hashes.
The sketch of a union is the k smallest hashes of both sketches, so texts can
be sketched in parts and merged.  Two sketches estimate how alike two texts
are, how much of one is in the other, and how many distinct shingles there
are; below k shingles all three are exact.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.columns import WHITE_SPACE, let, numbers, position_in
from logweave.sources.tables import read_table

#: Hashes in a sketch, and bits of a hash.  The error of a likeness is at most 0.5 / sqrt(SIZE).
SIZE, HASH_BITS = 128, 40
SHINGLE_WORDS = 5


def sketch(text: Column, size: int = SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text.  A text of fewer words is one shingle; null and blank texts have no hash."""
    hashed = F.transform(F.array_remove(F.split(text, WHITE_SPACE), ""), lambda word: F.xxhash64(word))

    def shingles(h: Column) -> Column:
        run = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))),
            lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(h, i + k) for k in range(words)]), 64 - HASH_BITS),
        )
        return F.when(F.size(h) > 0, F.slice(F.sort_array(F.array_distinct(run)), 1, size))

    return F.coalesce(let(hashed, shingles), F.array().cast("array<bigint>"))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of both texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts; 1 for two texts without words."""
    both = F.array_intersect(a, b)
    together = merge(a, b, size)
    return F.when(F.size(together) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(together, both)) / F.size(together)
    )


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles: exact for a sketch that isn't full."""
    largest = F.get(a, F.lit(size - 1))
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * float(1 << HASH_BITS) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as a string of fixed-width hexadecimal hashes."""
    digits = HASH_BITS // 4
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), digits, "0"))), "")


def with_next(df: DataFrame, row_id: str, rows_in_range: int = 4000, most_ranges: int = 4096) -> tuple[DataFrame, Window]:
    """Lay rows out so that ``lead`` over the returned window sees the next row by ``row_id``.

    The ids are cut into ranges at ids that occur.  The first row of a range
    is also placed behind the range before it, and the very first behind the
    last; these extra rows have ``_extra`` set and are to be dropped after
    use.  Every row moves once and no task holds more than a range.
    """
    ranges = max(1, min(most_ranges, df.count() // rows_in_range))
    cuts = df.agg(F.percentile_approx(row_id, [i / ranges for i in range(ranges)], 20 * ranges)).first()[0]
    cuts = sorted(set(cuts or [0]))
    at = (position_in(cuts, F.col(row_id)) - 1).cast("int")
    own = F.struct(F.col("_at").alias("_range"), F.lit(False).alias("_extra"))
    before = F.struct(F.pmod(F.col("_at") - 1, F.lit(len(cuts))).alias("_range"), F.lit(True).alias("_extra"))
    first = F.get(numbers(cuts), F.col("_at")) == F.col(row_id)
    placed = df.withColumn("_at", at).withColumn("_place", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))))
    return placed.select(*df.columns, "_place.*"), Window.partitionBy("_range").orderBy("_extra", row_id)


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and neighbours are.

    The edited copy shows what an edit does to a fingerprint: its last
    quarter is replaced by the beginning of the next document by id.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed, in_order = with_next(docs, "doc_id")
    n_chars = F.char_length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n_chars - quarter), F.substr(F.lead("text").over(in_order), F.lit(1), quarter))
    texts = placed.select("doc_id", "_range", "_extra", "text", n_chars.cast("long").alias("n_chars"), edited.alias("edited"))
    sketched = texts.select(
        "doc_id", "_range", "_extra", "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketch(F.col("text")).alias("own"),
        sketch(F.col("edited")).alias("changed"),
    )
    compared = sketched.withColumn("following", F.lead("own").over(in_order)).where(~F.col("_extra"))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("following")).alias("near_next"),
        distinct_shingles(F.col("own")).alias("n_shingles"),
        containment(F.col("own"), F.col("changed")).alias("kept_in_edited"),
    )
