"""Removal of lines that repeat an earlier line, up to one edited word.

A line goes if an earlier line (smaller document id, then line number) of any document has the
same words, or the same but for one word replaced, inserted or removed. It is judged against the
input, not against what is left. Lines under five words go only if all words are the same, as one
word is too much of them. Blank lines stay.

Near lines are found by deletion neighbourhoods: a line emits, for each place, the hash of its
words with the word there left out, and of all its words with a gap there. Two lines within the
bound share such a key, and all lines of a key are within the bound of each other, so each line
need only meet the earliest. To keep the neighbourhoods few, lines emit them only if another line
shares a half with them; a single edit leaves the first or the last half as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.shared import bound, dealt, stored, unused, words

MIN_WORDS = 5  # of lines that may differ by a word


def half_keys(w: Column) -> Column:
    """Hashes of the halves, of which two lines within one edit share at least one."""
    m = F.shiftright(F.size(w), 1)
    first = lambda h: F.xxhash64(F.lit(0), F.slice(w, F.lit(1), h))
    last = lambda h: F.xxhash64(F.lit(1), F.slice(w, F.size(w) - h + 1, h))
    return F.array(first(m), last(m), F.when(F.size(w) % 2 == 0, last(m - 1)).otherwise(first(m + 1)))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one replaced, inserted or removed word."""
    same = lambda x, y: F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
    start, end = same(a, b), same(F.reverse(a), F.reverse(b))
    longer = F.greatest(F.size(a), F.size(b))
    return (start == 0) | ((F.abs(F.size(a) - F.size(b)) <= 1) & (start + end - 2 >= longer - 1))


def neighbourhood(lines: DataFrame) -> DataFrame:
    """``at, gap, rest``: for each line and place, the hash of the other words with a gap there.

    ``lines`` has at (the line's place) and w (its words). Words are hashed together with their
    positions and combined by XOR, so that running totals give every variant in linear time.
    """
    each = lines.select("at", F.size("w").alias("n"), F.posexplode("w").alias("i", "word"))
    up_to = Window.partitionBy("at").orderBy("i")
    line = Window.partitionBy("at")
    kept, moved = F.xxhash64("i", "word"), F.xxhash64(F.col("i") - 1, "word")
    sums = (each.withColumn("kept", kept).withColumn("moved", moved)
            .withColumn("before", F.bit_xor("kept").over(up_to).bitwiseXOR(F.col("kept")))
            .withColumn("after", F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(up_to)))
            .withColumn("all", F.bit_xor("kept").over(line)))
    key = lambda gap, rest: F.struct(gap.alias("gap"), rest.alias("rest"))
    i = F.col("i")
    variants = F.array(key(i, F.col("before").bitwiseXOR(F.col("after"))), key(i, F.col("all")))
    at_end = F.array(key(i + 1, F.col("all")))
    return (sums.select("at", F.explode(F.when(i == F.col("n") - 1, F.concat(variants, at_end)).otherwise(variants)).alias("v"))
            .select("at", "v.gap", "v.rest"))


def repeated_lines(texts: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line``: the places of all lines that go. ``texts`` has doc_id, text and, dealt out by them, a and b."""
    key = lambda place: (F.xxhash64(f"{place}doc_id").alias("a"), F.col(f"{place}text_hash").alias("b"))
    keys = lambda line: bound(words(line, " "), lambda w: F.when(line.rlike(r"(?U)\S"), F.struct(
        F.xxhash64(w).alias("h"), F.hash(w).alias("i"), F.when(F.size(w) >= MIN_WORDS, half_keys(w)).alias("halves"))))
    each = F.posexplode(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), keys)).alias("line", "keys")
    lines = texts.select("doc_id", F.col("b").alias("text_hash"), each).filter("keys is not null")
    marked = stored(lines.select(F.struct("doc_id", "line", "text_hash").alias("at"), "keys.*"), "lines")
    first = marked.groupBy("h", "i").agg(F.min("at").alias("first"))
    copies = marked.select("at", "h", "i").join(first, ["h", "i"])

    # distinct lines that share a half with another distinct line
    halves = (marked.groupBy("h", "i").agg(F.min("at").alias("at"), F.first("halves").alias("halves"))
              .select("at", F.explode("halves").alias("half")))
    shared = halves.groupBy("half").count().filter("count > 1").select("half")
    close = halves.join(shared, "half", "left_semi").select("at").distinct()
    wanted = close.groupBy(F.struct("at.doc_id", "at.text_hash").alias("of")).agg(F.collect_set("at.line").alias("wanted")).select(*key("of."), "wanted")
    body = bound(F.split("text", "\n"), lambda all_: F.transform("wanted", lambda i: F.struct(i.alias("line"), all_[i].alias("body"))))
    near = stored(texts.join(wanted.hint("merge"), ["a", "b"]).dropDuplicates(["a", "b"])
                  .select("doc_id", F.col("b").alias("text_hash"), F.explode(body).alias("l"))
                  .select(F.struct("doc_id", "l.line", "text_hash").alias("at"), words(F.col("l.body"), " ").alias("w")), "near-lines")
    keys = stored(neighbourhood(near), "neighbourhoods")
    common = keys.groupBy("gap", "rest").count().filter("count > 1").select("gap", "rest")  # few are, which spares sorting all
    alike = stored(keys.join(common, ["gap", "rest"]), "common-neighbourhoods")
    earliest = alike.groupBy("gap", "rest").agg(F.min("at").alias("earlier"))
    pairs = alike.join(earliest, ["gap", "rest"]).filter("earlier < at").select("at", "earlier").distinct()
    other = near.select(F.col("at").alias("earlier"), F.col("w").alias("earlier_w"))
    edited = pairs.join(near, "at").join(other, "earlier").filter(within_one_edit(F.col("w"), F.col("earlier_w"))).select("at")

    # a distinct line that is near an earlier one goes with all its copies
    near_first = edited.distinct().select(F.col("at").alias("first"), F.lit(True).alias("near"))
    return copies.join(near_first, "first", "left").filter("near or first < at").select("at.*")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with their remaining lines, ``n_chars`` adapted, and ``lines_removed`` and ``share_left`` added.

    ``share_left`` is the part of a text's characters that stays, 1 for empty texts.
    Null texts stay null. Repeated rows of one document are one document and keep the same lines;
    documents that share an id but not a text are told apart. Other columns are kept, whatever their names.
    Whole texts are dealt out once, by document; both joins that need them go by that.
    """
    a, b, of_a, of_b, lines = (unused(documents, name) for name in ("key_a", "key_b", "of_a", "of_b", "gone"))
    keyed = documents.select("*", F.xxhash64("doc_id").alias(a), F.hash(F.coalesce("text", F.lit(""))).alias(b))
    dealt_out = documents.sparkSession.table(dealt(keyed, "documents", a, b))
    gone = (repeated_lines(dealt_out.select("doc_id", "text", F.col(a).alias("a"), F.col(b).alias("b")))
            .groupBy(F.xxhash64("doc_id").alias(of_a), F.col("text_hash").alias(of_b)).agg(F.collect_set("line").alias(lines)))
    rest = bound(F.split("text", "\n"), lambda all_: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), F.col(lines)), lambda i: all_[i]), "\n"))
    joined = dealt_out.join(gone.hint("merge"), (F.col(a) == F.col(of_a)) & (F.col(b) == F.col(of_b)), "left")
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(rest)
    columns = [text.alias("text") if c == "text" else F.col(c) for c in documents.columns if c not in ("lines_removed", "share_left")]
    changed = F.col(lines).isNotNull()
    out = joined.select(*columns, F.when(changed, F.size(lines)).otherwise(0).alias("lines_removed"),
                        F.when(changed, F.length(text) / F.length("text")).otherwise(1.0).alias("share_left"))
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else out
