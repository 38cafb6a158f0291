"""Removal of lines that repeat an earlier line of the corpus, word for word or nearly so."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

BUCKETS = 1 << 16
LINE, KEPT = ["doc_id", "line"], ["keep_doc_id", "keep_line"]
SPACING = r"(?U)(?: ?[\s&&[^ ]]|  )\s*"  # any white space between words but a single blank


def _split_lines(docs: DataFrame) -> DataFrame:
    """Every line that has a word, its words separated by single blanks."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    return lines.select("doc_id", "line", _once(F.trim(F.regexp_replace("content", SPACING, " "))).alias("content")).where(
        "content != ''")


def _words(line: Column) -> Column:
    """Hashes of the words of a line, which are separated by single blanks."""
    return F.transform(F.split(line, " "), lambda word: F.xxhash64(word))


def _starts(words: Column, shingle: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0)))


def _token(words: Column, start: Column, shingle: int) -> Column:
    """Hash of ``shingle`` successive words, or of all words of a shorter line."""
    return F.xxhash64(*(F.get(words, start + k) for k in range(shingle)))


def _tokens(words: Column, shingle: int) -> Column:
    """The different tokens of a line."""
    return F.array_distinct(F.transform(_starts(words, shingle), lambda i: _token(words, i, shingle)))


def _once(value: Column) -> Column:
    """Generator of the value itself: the optimizer can't copy its expression to where it is used."""
    return F.explode(F.array(value))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a 128-bit key of their words."""
    return _split_lines(docs.where("doc_id is not null and text is not null")).select(
        "doc_id", "line", F.xxhash64("content").alias("k1"), F.xxhash64(F.lit(1), "content").alias("k2"), "content")


def _rarity(lines: DataFrame, shingle: int) -> Column:
    """Array of the logarithmic frequency of each bucket of tokens, counted over all lines.

    Its size is fixed, so it can go to every task as a constant. Any order by it is the
    same for all lines, which is all that an exact prefix filter needs; tokens that share
    a bucket cost time only.
    """
    started = lines.select("words", F.explode(_starts(F.col("words"), shingle)).alias("i"))
    counted = (started.select(_bucket(_token(F.col("words"), F.col("i"), shingle)).alias("b"))
               .groupBy("b").agg(F.count(F.lit(1)).alias("n")))
    known = {r.b: r.n for r in counted.collect()}  # a row for each bucket at most
    levels = (min(1023, int(16 * math.log2(known.get(b, 0) + 1))) for b in range(BUCKETS))
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def _bucket(token: Column) -> Column:
    return token.bitwiseAND(F.lit(BUCKETS - 1))


def _ranked(tokens: Column, levels: Column) -> Column:
    """Tokens sorted from rare to frequent: the level in the high bits, then the hash."""
    return F.sort_array(F.transform(tokens, lambda t: F.shiftleft(
        F.get(levels, _bucket(t).cast("int")), 53).bitwiseOR(F.shiftrightunsigned(t, 11))))


def _shared_tokens(distinct: DataFrame) -> DataFrame:
    """Prefix tokens that stand in more than one line, for each of their lines, with the first of them.

    Tokens are counted alone first. Those of a single line, which are most, then go before
    the lines meet. ``rest`` counts the tokens from this one on, ``lines`` the lines that have it.
    """
    counts = distinct.select(F.explode("prefix").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("lines"))
    often = materialize(counts.where("lines > 1"))
    token = F.col("token")
    postings = distinct.select(*LINE, "n", F.posexplode("prefix").alias("at", "token")).where(_may_hold(often, token))
    own = F.struct(*LINE, "n", (F.col("n") - F.col("at")).alias("rest")).alias("own")
    met = materialize(postings.select("token", own).join(often, "token"))
    return met.join(met.groupBy("token").agg(F.min("own").alias("first")), "token")


def _reachable(earlier: Column, later: Column, similarity: float) -> Column:
    """Whether two lines that share a token can still reach ``similarity``, by their order, lengths and places."""
    n1, n2 = earlier["n"], later["n"]
    before = F.struct(earlier["doc_id"], earlier["line"]) < F.struct(later["doc_id"], later["line"])
    long_enough = F.least(n1, n2) >= similarity * F.greatest(n1, n2) - 1e-9
    return before & long_enough & ((1 + similarity) * F.least(earlier["rest"], later["rest"]) >= similarity * (n1 + n2) - 1e-9)


def _pairs(shared: DataFrame, similarity: float) -> DataFrame:
    """Lines (``first`` the earlier, ``own`` the later) that can reach ``similarity``."""
    return shared.where(_reachable(F.col("first"), F.col("own"), similarity)).select(
        "own.doc_id", "own.line", F.col("first.doc_id").alias("keep_doc_id"), F.col("first.line").alias("keep_line")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, every_match: bool = True) -> DataFrame:
    """Find every line that is similar to an earlier one (by ``doc_id``, then position).

    Lines are sets of ``shingle``-word tokens; lines count as repeated at a Jaccard
    similarity of ``similarity`` or more. A shorter line is a single token, so it repeats
    only lines of the same words. Any white space separates words. Equal lines are first reduced to their earliest
    occurrence, so a line that stands in a third of all documents meets nothing in bulk.
    The others go through an exact set-similarity join: tokens in order of rarity, only
    the rarest ones (the prefix) looked up, pairs cut by length and by position, and the
    rest verified on all tokens.

    Returns ``doc_id, line`` (from 0), ``keep_doc_id, keep_line`` (an earlier match, which may
    itself repeat another) and ``similarity``: one row for each later occurrence of an equal
    line, with the earliest one, and one for each two different lines that are similar, at
    their earliest occurrences. Without ``every_match`` a line has one of its matches only.
    Each is then first compared with the first line of each of its tokens; only lines that
    differ from all of these meet every earlier line, which spares near copies of one line
    from all meeting each other.
    Lines without words never count as repeated, nor do lines of rows with a null
    ``doc_id`` or text. Rows that repeat a ``doc_id`` count as one document.
    """
    lines = _lines(docs)
    worded = lines.select("doc_id", "line", "k1", "k2", _once(_words(F.col("content"))).alias("words"))
    levels = _rarity(worded, shingle)
    ranked = _once(_ranked(_tokens(F.col("words"), shingle), levels))
    prefix = F.slice("ranked", 1, F.col("n") - F.ceil(similarity * F.col("n") - 1e-9).cast("int") + 1)
    distinct = materialize(
        worded.select("doc_id", "line", "k1", "k2", ranked.alias("ranked")).withColumn("n", F.size("ranked"))
        .select("doc_id", "line", "k1", "k2", "n", prefix.alias("prefix"))
        .groupBy("k1", "k2", "n", "prefix")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.max(F.struct("doc_id", "line")).alias("last"))
        .select("first.*", "k1", "k2", "n", "prefix", (F.col("first") != F.col("last")).alias("copied")))
    return _copies(lines, distinct).unionByName(_near_lines(docs, distinct, similarity, shingle, every_match))


def _copies(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Every later occurrence of an equal line."""
    firsts = distinct.where("copied").select("k1", "k2", F.col("doc_id").alias("keep_doc_id"), F.col("line").alias("keep_line"))
    return (lines.select("doc_id", "line", "k1", "k2").join(firsts, ["k1", "k2"])
            .where(F.struct(*LINE) != F.struct(*KEPT))
            .select(*LINE, *KEPT, F.lit(1.0).alias("similarity")).distinct())


def _near_lines(docs: DataFrame, distinct: DataFrame, similarity: float, shingle: int, every_match: bool) -> DataFrame:
    """The lines that are similar to an earlier, different one, each with every match or with one."""
    shared = materialize(_shared_tokens(distinct))
    sets = _token_sets(docs, shared.select("own.doc_id", "own.line").distinct(), shingle)
    if every_match:
        return _similar(_pairs(_met(shared.select("token", "own"), shared), similarity), sets, similarity)
    settled = materialize(_one_match(_similar(_pairs(shared, similarity), sets, similarity)))
    # A token of two lines has been tried already.
    open_ = shared.where("lines > 2").join(settled, [F.col("own.doc_id") == settled["doc_id"], F.col("own.line") == settled["line"]], "left_anti")
    met = _met(open_.select("token", "own", F.col("first").alias("tried")), shared.where("lines > 2")).where("first != tried")
    return settled.unionByName(_one_match(_similar(_pairs(met, similarity), sets, similarity)))


def _met(later: DataFrame, shared: DataFrame) -> DataFrame:
    """``later`` lines with all lines (``first``) that have one of their tokens."""
    return later.join(shared.select("token", F.col("own").alias("first")), "token")


def _one_match(pairs: DataFrame) -> DataFrame:
    """The earliest of the matches found for each line."""
    return pairs.groupBy(*LINE).agg(F.min(F.struct(*KEPT, "similarity")).alias("m")).select(*LINE, "m.*")


def _token_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """All tokens of the wanted lines."""
    wanted = materialize(wanted)
    content = _split_lines(docs.where("text is not null")).where(_may_hold(wanted, F.xxhash64(*LINE))).join(wanted, LINE)
    return materialize(content.select(*LINE, _once(_words(F.col("content"))).alias("words"))
                       .select(*LINE, _tokens(F.col("words"), shingle).alias("tokens"))
                       .distinct())  # rows that repeat an id may differ in a line


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs that reach ``similarity``, with its value."""
    kept = sets.select(F.col("doc_id").alias("keep_doc_id"), F.col("line").alias("keep_line"),
                       F.col("tokens").alias("keep_tokens"))
    both = F.size(F.array_intersect("tokens", "keep_tokens"))
    return (pairs.join(sets, LINE).join(kept, KEPT)
            .select(*LINE, *KEPT, (both / (F.size("tokens") + F.size("keep_tokens") - both)).alias("similarity"))
            .where(F.col("similarity") >= similarity - 1e-9)
            .groupBy(*LINE, *KEPT).agg(F.max("similarity").alias("similarity")))


def _may_hold(wanted: DataFrame, key: Column) -> Column:
    """Condition that holds for rows whose ``key`` is in ``wanted`` and for few others, which then need no shuffle.

    It looks up one of 64 flags in each bucket. Like the levels of rarity, the flags have a
    fixed size, whatever the corpus; the more keys are wanted, the more others pass too. They
    are a subquery, since Spark's driver writes out constants anew with each text of a plan.
    """
    at = _bucket(key).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 58).cast("int"))
    none = wanted.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("b"), F.lit(0).cast("long").alias("flags"))
    held = materialize(wanted.select(at.alias("b"), flag.alias("flags")).unionByName(none).groupBy("b").agg(F.bit_or("flags").alias("flags")))
    flags = held.agg(F.sort_array(F.collect_list(F.struct("b", "flags"))).alias("all")).select("all.flags").scalar()
    return F.get(flags, at).bitwiseAND(flag) != 0


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """``docs`` with every repeated line taken out of its text; all rows and columns stay.

    ``n_chars``, where there is such a column, is set anew for texts that change.
    """
    gone = (repeated_lines(docs, similarity, shingle, every_match=False).groupBy(F.col("doc_id").alias("gone_from"))
            .agg(F.collect_set("line").alias("gone_lines")))
    joined = docs.join(gone, docs["doc_id"] == gone["gone_from"], "left")
    lines = F.split(docs["text"], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone["gone_lines"])
    text = F.when(gone["gone_lines"].isNull(), docs["text"]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(gone["gone_lines"].isNull(), docs["n_chars"]).otherwise(F.length(text)).cast(
            docs.schema["n_chars"].dataType)
    return joined.select(*(changed.get(c, docs[c]).alias(c) for c in docs.columns))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of ``documents`` that repeats an earlier one, with all that it is similar to."""
    return repeated_lines(read_table(spark, root, "documents"))
