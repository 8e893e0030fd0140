"""Removal of repeated lines across documents, exact and off by one character.

The earliest copy of a line stays. Lines within one edit of each other are
found through their deletion neighbourhoods: texts and all their variants with
one character deleted become hashed keys, lines with an equal key are joined,
and their edit distance is verified. One edit leaves the first or the second
half of a line as it was, so only lines that share a half with a different
line emit a neighbourhood, and only that of the other half.

Short lines recur by chance, so one goes only as part of a copied passage: when
it and the lines next to it, together long enough, stand the same way earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import broadcast_if_small, let, scratch_table
from courtline.sources.files import spread

# Shorter lines ("Yes.", "Page 3") recur by chance; they are compared along with their neighbours.
MIN_CHARS = 20
EDITS = 1
# Characters hashed anew for each deleted one.
BLOCK = 128
# First places by document: of long lines, of short lines alone, and of short lines with the lines before or after.
KINDS = ("long", "new", "before", "after")


def _keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with their lines and a key that rows of equal id and text share."""
    return documents.withColumns(
        {
            "doc_key": F.xxhash64("doc_id", "text"),
            "lines": F.split(F.coalesce("text", F.lit("")), "\n"),
        }
    )


def _halves(line: Column) -> list[tuple[Column, Column, Column]]:
    """(half, the rest of the line, whether the rest may lose a character) for each way to share a half.

    Of two lines one edit apart, one half is the same in both. The line is cut
    as for a partner of the same length, then as for one with a character more.
    """
    found = []
    for more in (0, 1):
        longer = F.length(line) + more
        cut = F.floor(longer / 2).cast("int")
        found.append((F.substring(line, F.lit(1), cut), F.substring(line, cut + 1, F.length(line)), F.lit(more == 0)))
        found.append((F.right(line, longer - cut), F.left(line, cut - more), F.lit(more == 0)))
    return found


def _half_keys(line: Column) -> Column:
    lengths = [F.length(line) + more for more in (0, 0, 1, 1)]
    return F.array(*(F.xxhash64(n, F.lit(i % 2), half) for i, (n, (half, _, _)) in enumerate(zip(lengths, _halves(line)))))


def _text_key(text: Column) -> Column:
    """A hash of a text as the exclusive or of its blocks' hashes."""
    blocks = F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK).cast("int"))
    hashes = F.transform(blocks, lambda k: F.xxhash64(F.substring(text, k * BLOCK + 1, F.lit(BLOCK)), k))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def deletion_keys(text: Column) -> Column:
    """:func:`_text_key` of every text that one deleted character makes of ``text``.

    Only the block that loses the character is hashed anew for each; blocks
    before it stay and blocks behind it move up by one. So the work grows with
    the length of the text, not with its square.
    """
    blocks = F.sequence(F.lit(0), F.floor((F.length(text) - 1) / BLOCK).cast("int"))

    def hashes(start: int) -> Column:
        return F.transform(blocks, lambda k: F.xxhash64(F.substring(text, k * BLOCK + start, F.lit(BLOCK)), k))

    def combined(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))

    def in_block(k: Column, stay: Column, move: Column) -> Column:
        others = combined(F.slice(stay, F.lit(1), k)).bitwiseXOR(combined(F.slice(move, k + 2, F.size(move))))

        def without(block: Column) -> Column:
            places = F.sequence(F.lit(1), F.least(F.length(block), F.lit(BLOCK)))
            return F.transform(
                places,
                lambda i: F.xxhash64(F.concat(F.left(block, i - 1), F.substring(block, i + 1, F.lit(BLOCK))), k),
            )

        return let(
            others, lambda rest: F.transform(let(F.substring(text, k * BLOCK + 1, F.lit(BLOCK + 1)), without), lambda h: h.bitwiseXOR(rest))
        )

    keys = let(hashes(1), lambda stay: let(hashes(2), lambda move: F.flatten(F.transform(blocks, lambda k: in_block(k, stay, move)))))
    return F.when(F.length(text) > 0, keys).otherwise(F.array().cast("array<long>"))


def distinct_lines(keyed: DataFrame) -> DataFrame:
    """(line_id, first, halves) of every different line of MIN_CHARS or more.

    ``first`` is its earliest place: by doc_id (rows without one last), then position.
    """
    places = keyed.select("doc_id", "doc_key", F.posexplode("lines").alias("position", "line"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc_key", "position")
    return (
        places.where(F.length("line") >= MIN_CHARS)
        .select(F.xxhash64("line").alias("line_id"), place.alias("place"), _half_keys(F.col("line")).alias("halves"))
        .groupBy("line_id")
        .agg(F.min("place").alias("first"), F.min("halves").alias("halves"))
    )


def _shared(keys: DataFrame, name: str) -> DataFrame:
    """Rows of ``keys`` (key, line_id, any others) whose key another line has too."""
    several = keys.groupBy("key").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b")).where("a != b")
    return keys.join(broadcast_if_small(scratch_table(several.select("key"), name)), "key")


def near_repeats(keyed: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line_id) of the lines within one edit of a line that comes earlier.

    Lines meet twice: first by a half that both have, then by that half and
    the deletion neighbourhood of the rest.
    """
    halves = distinct.select("line_id", F.posexplode("halves").alias("cut", "key"))
    halves = scratch_table(_shared(halves, "shared-halves"), "candidate-halves")
    ids = scratch_table(halves.select("line_id").distinct(), "candidate-lines")
    lines = (
        keyed.select(F.explode("lines").alias("line"))
        .where(F.length("line") >= MIN_CHARS)
        .withColumn("line_id", F.xxhash64("line"))
        .join(broadcast_if_small(ids), "line_id")
        .dropDuplicates(["line_id"])
    )
    candidates = scratch_table(lines.join(distinct.select("line_id", "first"), "line_id"), "candidate-texts")

    ways = [
        F.when(F.col("cut") == cut, F.struct(rest.alias("rest"), shrinks.alias("shrinks")))
        for cut, (_, rest, shrinks) in enumerate(_halves(F.col("line")))
    ]
    rests = spread(halves.join(candidates.select("line_id", "line"), "line_id")).select(
        "line_id", F.col("key").alias("half"), F.coalesce(*ways).alias("way")
    )
    variants = F.when(F.col("way.shrinks"), deletion_keys(F.col("way.rest"))).otherwise(F.array(_text_key(F.col("way.rest"))))
    keys = rests.select("line_id", "half", F.explode(variants).alias("variant"))
    keys = scratch_table(keys.select("line_id", F.xxhash64("half", "variant").alias("key")), "line-variants")
    meeting = _shared(keys, "shared-variants")
    left, right = meeting.alias("l"), meeting.alias("e")
    pairs = left.join(right, F.expr("l.key = e.key and l.line_id != e.line_id")).select(
        F.col("l.line_id").alias("line_id"), F.col("e.line_id").alias("earlier_id")
    )
    earlier = candidates.select(
        F.col("line_id").alias("earlier_id"), F.col("line").alias("earlier_line"), F.col("first").alias("earlier_first")
    )
    return (
        pairs.distinct()
        .join(candidates, "line_id")
        .join(earlier, "earlier_id")
        .where(F.col("earlier_first") < F.col("first"))
        .where(F.levenshtein("line", "earlier_line", EDITS) >= 0)
        .select("line_id")
        .distinct()
    )


def _short_lines(lines: Column) -> Column:
    """(position, keys) of the lines under MIN_CHARS, blank ones aside; a key for each of KINDS but the first.

    A passage is the line and as many neighbours on one side as make MIN_CHARS.
    Where the document ends before that, the other side's passage stands in,
    and in a document shorter than that the whole of it.
    """

    def passage(near: Column) -> Column:
        def longer(text: Column, x: Column) -> Column:
            return F.when(F.length(text) >= MIN_CHARS, text).otherwise(F.concat(text, x["line"], F.lit("\n")))

        return F.aggregate(near, F.lit(""), longer)

    def keys(line: Column, before: Column, after: Column, at: Column) -> Column:
        def whole(text: Column, side: int) -> Column:
            return F.when(F.length(text) >= MIN_CHARS, F.xxhash64(text, F.lit(side)))

        sides = whole(before, 0), whole(after, 1)
        document = F.xxhash64(before, after, at)
        return F.array(F.xxhash64(line), F.coalesce(*sides, document), F.coalesce(*sides[::-1], document))

    def short(filled: Column) -> Column:
        def keyed(x: Column, i: Column) -> Column:
            start = F.greatest(i + 2 - MIN_CHARS, F.lit(1))
            before = passage(F.reverse(F.slice(filled, start, i + 2 - start)))
            after = passage(F.slice(filled, i + 1, F.lit(MIN_CHARS)))
            found = F.struct(x["position"].alias("position"), keys(x["line"], before, after, i).alias("keys"))
            return F.when(F.length(x["line"]) < MIN_CHARS, found)

        return F.filter(F.transform(filled, keyed), lambda x: x.isNotNull())

    placed = F.transform(lines, lambda line, i: F.struct(i.alias("position"), line.alias("line")))
    return let(F.filter(placed, lambda x: x["line"].rlike(r"\S")), short)


def first_short_lines(keyed: DataFrame) -> DataFrame:
    """(kept_key, position, kind): where each key of a short line stands first."""
    short = keyed.select("doc_id", "doc_key", F.explode(_short_lines(F.col("lines"))).alias("short"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc_key", "short.position")
    return (
        short.select(place.alias("place"), F.posexplode("short.keys").alias("kind", "key"))
        .groupBy("kind", "key")
        .agg(F.min("place").alias("first"))
        .select(
            F.col("first.doc_key").alias("kept_key"),
            "first.position",
            F.element_at(F.array(*map(F.lit, KINDS[1:])), F.col("kind") + 1).alias("kind"),
        )
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, any others) with repeated lines taken out of ``text``.

    Two columns are added: ``own_lines`` counts the lines of any length that stand
    nowhere earlier, blank ones aside, and ``removed_lines`` those that went. Lines
    under MIN_CHARS go only as part of a copied passage, blank ones never. A NULL
    text stays NULL. Fully repeated rows (equal doc_id and text) count as one
    document and keep the same lines.
    """
    keyed = _keyed(documents.select("doc_id", "text"))
    distinct = scratch_table(distinct_lines(keyed), "distinct-lines")
    repeats = broadcast_if_small(scratch_table(near_repeats(keyed, distinct), "near-repeats"))
    kept = (
        distinct.join(repeats, "line_id", "left_anti")
        .select(F.col("first.doc_key").alias("kept_key"), "first.position", F.lit("long").alias("kind"))
        .unionByName(first_short_lines(keyed))
        .groupBy("kept_key")
        .agg(*(F.collect_list(F.when(F.col("kind") == kind, F.col("position"))).alias(f"kept_{kind}") for kind in KINDS))
    )
    long, new_short, before, after = (F.coalesce(f"kept_{kind}", F.array().cast("array<int>")) for kind in KINDS)

    def remaining(lines: Column) -> Column:
        blank = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: ~lines[i].rlike(r"\S") & (F.length(lines[i]) < MIN_CHARS))
        stay = F.array_sort(F.concat(long, F.array_intersect(before, after), blank))
        return let(
            stay,
            lambda places: F.struct(
                F.array_join(F.transform(places, lambda i: lines[i]), "\n").alias("text"),
                (F.size(lines) - F.size(places)).alias("removed"),
            ),
        )

    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    columns = [c for c in documents.columns if c not in ("own_lines", "removed_lines")]
    return (
        documents.select(*columns, F.xxhash64("doc_id", "text").alias("kept_key"))
        .join(kept, "kept_key", "left")
        .withColumn("remaining", let(lines, remaining))
        .select(
            *(F.when(F.col("text").isNotNull(), F.col("remaining.text")).alias(c) if c == "text" else c for c in columns),
            (F.size(long) + F.size(new_short)).alias("own_lines"),
            F.col("remaining.removed").alias("removed_lines"),
        )
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their repeated lines."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(documents)


def with_own_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated lines. A document that lost lines and has none
    of its own, long or short, goes; ``n_chars`` follows the text."""
    kept = without_repeated_lines(documents).where("removed_lines = 0 or own_lines > 0")
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return kept.select(*documents.columns)
