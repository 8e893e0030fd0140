"""I-Match document fingerprints over several randomised lexicons.

Only terms that tell documents apart without being rare count: those whose
inverse document frequency lies in a band. A document's distinct terms of that
lexicon are sorted and hashed, once for each of several random subsets of the
lexicon. Equal texts agree in every hash; the more two texts differ, the fewer
subsets are untouched by the difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.text import broadcast_if_small, let, scratch_table

# The band, as shares of all documents that hold the term: ln(5) to ln(50) in inverse document frequency.
# The lower share bounds the lexicon: at most (mean distinct terms of a document) / LEAST_SHARE terms.
LEAST_SHARE = 0.02
MOST_SHARE = 0.2
LEXICONS = 64  # by two times three bits of a term's hash
DOCUMENTS_PER_RANGE = 1000

_NO_TERM = "0000"


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text."""
    words = F.filter(F.split(F.lower(text), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(documents: DataFrame) -> DataFrame:
    """One row holding the array ``lexicon``: all terms of ``documents`` (text) in the band."""
    total = documents.count()
    return (
        documents.select(F.explode(terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .count()
        .where(F.col("count").between(LEAST_SHARE * total, MOST_SHARE * total))
        .agg(F.collect_list("term").alias("lexicon"))
    )


def with_fingerprint(documents: DataFrame, text: str, name: str, known: Column) -> DataFrame:
    """``documents`` with a fingerprint ``name`` of the column ``text``: four hexadecimal
    digits for each lexicon subset. A text without any term of the lexicon
    ``known`` is fingerprinted by all its terms, so short texts have one too."""

    def digits(members: Column) -> Column:
        return F.when(F.size(members) == 0, _NO_TERM).otherwise(F.right(F.hex(F.xxhash64(members)), F.lit(4)))

    def split(members: Column, shift: int, use: Callable[[Column], Column]) -> Column:
        """``use`` on each of the eight parts that three bits of the terms make."""

        def part(k: Column) -> Column:
            return F.filter(members, lambda t: F.shiftright(t, shift).bitwiseAND(F.lit(7)) == k)

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda k: let(part(k), use)), "")

    all_terms, found = F.col(f"{name}_terms"), F.col(f"{name}_found")
    return (
        documents.withColumn(f"{name}_terms", terms(F.col(text)))
        .withColumn(f"{name}_found", F.array_intersect(all_terms, known))
        .withColumn(name, let(F.array_sort(F.when(F.size(found) > 0, found).otherwise(all_terms)), lambda x: split(x, 0, lambda y: split(y, 3, digits))))
        .drop(f"{name}_terms", f"{name}_found")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of lexicon subsets with terms in either text whose hashes agree; 1 for two texts without terms."""

    def part(x: Column, k: Column) -> Column:
        return F.substring(x, k * 4 + 1, F.lit(4))

    places = F.sequence(F.lit(0), F.lit(LEXICONS - 1))
    used = F.size(F.filter(places, lambda k: (part(a, k) != _NO_TERM) | (part(b, k) != _NO_TERM)))
    same = F.size(F.filter(places, lambda k: (part(a, k) != _NO_TERM) & (part(a, k) == part(b, k))))
    return F.when(a == b, 1.0).otherwise(same / F.greatest(used, F.lit(1)))


def with_next(documents: DataFrame, columns: list[str], prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``prepare(documents)`` with ``next``, a struct of ``columns`` from the row with the
    next smaller doc_id; the last row is followed by the first.

    Rows are ordered inside ranges of ids, in parallel; only the ranges
    themselves, a thousandth of the rows, are put in order as a whole. Rows
    without a doc_id come last, rows that share one in the order of their content.
    """
    low, high, rows = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * DOCUMENTS_PER_RANGE // max(1, rows))
    part = F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / width), F.lit(-1))
    order = Window.partitionBy("range").orderBy(F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    ranked = prepare(documents).withColumn("range", part).withColumns(
        {"place": F.row_number().over(order), "next": F.lead(F.struct(*columns)).over(order)}
    )
    following = Window.orderBy(F.desc("range"))
    whole = following.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = (
        documents.select(part.alias("range"))
        .distinct()
        .select("range", F.coalesce(F.lead("range").over(following), F.max("range").over(whole)).alias("next_range"))
    )
    # The first row of a range follows the last one of the range before. Those rows are
    # picked by their ids first; the list of ids is written, so that Spark knows its size.
    newest = scratch_table(documents.groupBy(part.alias("range")).agg(F.max("doc_id").alias("newest")), "range-heads")
    heads = prepare(
        documents.withColumn("range", part)
        .join(broadcast_if_small(newest.withColumnRenamed("range", "of")), F.expr("range = of and doc_id <=> newest"))
        .withColumn("place", F.row_number().over(order))
        .where("place = 1")
    ).select(F.col("range").alias("next_range"), F.struct(*columns).alias("head"))
    heads = ranges.join(heads, "next_range").select("range", "head")
    return (
        ranked.join(heads, "range", "left")
        .withColumn("next", F.coalesce("next", "head"))
        .drop("range", "place", "head")
    )


def compared_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of all ``documents`` (doc_id, text) and of an edited form of each.

    The edited text has its last half replaced by the beginning of the next
    document. Tells how alike a fingerprint finds a half-changed text and an
    unrelated one. NULL texts count as empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = scratch_table(lexicon(texts), "lexicon").scalar()

    def marked(rows: DataFrame) -> DataFrame:
        return with_fingerprint(rows, "text", "fingerprint", known)

    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half)
    )
    changed = with_next(texts, ["text", "fingerprint"], marked).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        edited.alias("edited"),
        "fingerprint",
        F.col("next.fingerprint").alias("next_fingerprint"),
    )
    return with_fingerprint(changed, "edited", "edited_fingerprint", known).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return compared_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
