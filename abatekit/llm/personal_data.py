"""Personal data in texts: exact patterns, widened by labelers whose reliability is learned."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
WRONG = {"regex": 0.01, "gazetteer": 0.1, "context": 0.5}  # highest share of wrong votes of each labeler
# Possessive forms of the patterns: the same matches, found in time linear in the text. A match
# starts at the beginning of a run of its characters, or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Groups of digits, which may be national phone numbers. International ones are matched whole, so
# that no part of them is taken for a national one.
GROUPS = PATTERNS["phone"] + r"|\(?[0-9]++\)?+(?:[\x20./-]\(?[0-9]++\)?+)++"
# Groups that have another meaning: addresses, dates and amounts.
OTHER_GROUPS = (r"^(?:\+.*|[0-9]+(?:\.[0-9]+){3}|(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}(?:\x20.*)?"
                r"|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?:\x20.*)?|[1-9][0-9]{0,2}(?:([.\x20])000)(?:\3[0-9]{3})*)$")
# Words that announce a kind of personal data.
ANNOUNCED = {
    "email": "e-?mail|mail|mailto|contact|write to|courriel|correo",
    "ip": "ip|host|server|address|addr|client",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
}


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, match: Column, digits: Column) -> Column:
    """Whether a match of a kind's pattern is one in form: ranges, lengths and check digits."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) * 1000 + F.coalesce(
            F.substring(F.ltrim(p, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 3255)
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(kind == "email")


def _found(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Matches of a pattern, checked in full, with the lengths needed to place them and the text around them."""
    def run(between: Column, matches: Column) -> Column:
        return F.transform(matches, lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(between, i)).alias("gap"), F.length(m).alias("size"),
            _valid(kind, m, F.regexp_replace(m, "[^0-9]+", "")).alias("valid"),
            F.length(F.regexp_replace(m, "[^0-9]+", "")).alias("digits"), F.size(F.split(m, "[^0-9]+")).alias("groups"),
            (m.rlike(OTHER_GROUPS) if kind == "groups" else F.lit(False)).alias("other"),
            F.right(F.get(between, i), F.lit(24)).alias("before"), F.left(F.get(between, i + 1), F.lit(4)).alias("after")))

    return F.when(text.rlike(hint), run(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))


def candidates(docs: DataFrame) -> DataFrame:
    """Every match of every pattern, placed in its text by running sums; texts without any keep a row."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.lit(None)
    searches = [*((k, PATTERNS[k], h) for k, h in zip(KINDS, ("@", r"[0-9]\.[0-9]", "[0-9]", r"\+[0-9]"))),
                ("groups", GROUPS, r"[0-9]\)?[\x20./-]\(?[0-9]")]
    found = F.concat(*(F.coalesce(_found(F.col("text"), *s), F.slice(_found(F.lit("0"), "card", "0", "0"), 1, 0))
                       for s in searches))
    rows = texts.select("row", "doc_id", F.explode_outer(F.filter(
        found, lambda c: (c["kind"] != "card") | (c["size"] > 0))).alias("c")).select("row", "doc_id", "c.*")
    upto = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("i"))
    return rows.select("row", "doc_id", "kind", "valid", "digits", "groups", "other", "before", "after", (upto - F.col("size")).alias("start"),
                       upto.alias("end"))


def _votes(found: DataFrame) -> DataFrame:
    """Votes of three labelers on each candidate (1 for, -1 against, 0 none) and its shape."""
    national = F.col("digits").between(7, 15) & ~F.col("other")
    kind = F.when(F.col("kind") != "groups", F.col("kind")).when(national, "phone")
    says = {k: F.col("before").rlike(rf"(?i)(?<!\pL)(?:{words})(?!\pL)[^\pL]*$") for k, words in ANNOUNCED.items()}
    own = F.coalesce(*(F.when(kind == k, says[k]) for k in KINDS))
    other = F.coalesce(*(F.when(kind == k, F.greatest(*(says[o] for o in KINDS if o != k))) for k in KINDS))
    glued = F.col("before").rlike(r"[\pL0-9_=/.\x22-]$") | F.col("after").rlike(r"^[\pL0-9_=/\x22-]")
    return found.select(
        "row", "doc_id", "start", "end", kind.alias("kind"), F.col("valid").alias("base"),
        F.when(F.col("valid"), 1).when(F.col("kind") == "groups", 0).otherwise(-1).alias("regex"),
        F.when(own, 1).when(other, -1).otherwise(0).alias("gazetteer"),
        F.when(glued, -1).otherwise(1).alias("context"),
        F.concat_ws(" ", F.least("digits", F.lit(20)), F.least("groups", F.lit(8))).alias("shape"))


def fit_votes(cells: list, prior: float = 0.5, steps: int = 50) -> dict[tuple, float]:
    """Expectation-maximisation over counted vote patterns, then a classifier of spans.

    ``cells`` has ``kind, regex, gazetteer, context, shape, n``. Each kind has a hidden
    truth; each labeler a learned chance of every vote given that truth, starting from
    labelers that are right in most cases. None is ever thought to be wrong more often than
    ``WRONG``: otherwise the truth could drift to mean whatever splits the votes best, such as
    standing free. The classifier (naive Bayes over votes and
    shape) is trained on the resulting probabilities. Returns the probability per cell.
    """
    voters, out = ("regex", "gazetteer", "context"), {}
    by_kind = defaultdict(list)
    for c in cells:
        by_kind[c["kind"]].append(c)
    for kind, own in by_kind.items():
        chance = {(v, s, y): (0.6 if s * (2 * y - 1) > 0 else 0.3 if not s else WRONG[v])
                  for v in voters for s in (-1, 0, 1) for y in (0, 1)}
        share, features = prior, voters
        for step in range(steps + 1):
            belief = []
            for c in own:
                odds = math.log(share / (1 - share)) + sum(
                    math.log(chance[f, c[f], 1] / chance[f, c[f], 0]) for f in features)
                belief.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
            if step == steps:
                break
            if step == steps - 1:
                features = (*voters, "shape")
            total = [sum(c["n"] * (1 - b) for c, b in zip(own, belief)), sum(c["n"] * b for c, b in zip(own, belief))]
            share = min(0.99, max(0.01, (total[1] + 1) / (sum(total) + 2)))
            chance = {}
            for f in features:
                values = {-1, 0, 1} if f != "shape" else {c["shape"] for c in own}
                for y in (0, 1):
                    for s in values:
                        seen = sum(c["n"] * (b if y else 1 - b) for c, b in zip(own, belief) if c[f] == s)
                        chance[f, s, y] = (seen + 1) / (total[y] + len(values))
                        if f in WRONG and s * (2 * y - 1) < 0:
                            chance[f, s, y] = min(chance[f, s, y], WRONG[f])
        out |= {(kind, *(c[v] for v in voters), c["shape"]): b for c, b in zip(own, belief)}
    return out


def find_personal_data(docs: DataFrame, accept: float = 0.9) -> DataFrame:
    """Spans of personal data in every text.

    Matches of the exact patterns that pass their checks are always spans (``base``).
    Other candidates (failed matches, groups of digits that may be national phone numbers)
    become spans if the trained classifier gives them at least ``accept``. Work on the driver
    is bounded by the number of vote patterns, some hundreds.

    Returns one row per input row: ``doc_id, spans`` (array of ``start, at, kind, end,
    base`` in order, in code points, ``at`` being the kind's place in ``KINDS``). Null
    texts count as empty; repeated rows get a row each; an empty table gives no rows.
    """
    votes = materialize(_votes(candidates(docs)))
    cell = ["kind", "regex", "gazetteer", "context", "shape"]
    cells = [r.asDict() for r in votes.where("kind is not null").groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).collect()]
    taken = [k for k, p in sorted(fit_votes(cells).items()) if p >= accept]
    added = F.concat_ws("|", *cell).isin(["|".join(map(str, k)) for k in taken]) if taken else F.lit(False)
    at = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("base") | added, F.struct("start", at.alias("at"), "kind", "end", "base"))
    return votes.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans")).drop("row")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document: exact matches by kind with their digest, and all spans found."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
