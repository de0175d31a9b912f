"""Personal data in texts: fixed formats, and identifiers learnt from their contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their formats.
They also seed a search for identifiers of other formats, and so do long random-looking
keys, which seed the search for secrets.  A pattern is what stands in front of an
identifier from the last word with a letter on, such as ``password=`` or ``token = "``.  Patterns and identifiers form a graph: a pattern is as
reliable for a kind as the identifiers that follow it, and an identifier as the best
of its patterns.  After a few rounds of scoring, words with a digit or @ that follow
a reliable pattern are personal data of that kind, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.storage import saved
from txnrisk.llm.text import GAP
from txnrisk.session import table

#: Formats of personal data in the order of their kinds.  Possessive repeats and starts
#: at the edge of a run keep matching linear in the length of a text.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Keys that seed secrets: 16 and more letters and digits, some of each.
SEEDS = {"secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+"}
KINDS = [*FORMATS, *SEEDS]
#: Words, or their parts after a label, that may be identifiers of another format.
_EDGE = r" \t\n\x0B\f\r\"'=:,;()<>\[\]"
IDENTIFIER = rf"(?<![^{_EDGE}])[^{_EDGE}0-9@]*+[0-9@][^{_EDGE}]*+"
#: Characters in front of an identifier in which its pattern is looked for.
CONTEXT_CHARS = 40
#: Rounds of scoring, the score that counts as reliable, and the known identifiers a pattern needs.
ROUNDS, RELIABLE, MIN_SEEDS = 3, 0.8, 3


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a format is one of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "ip", value.rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
            .when(kind == "card", F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.char_length(digits).between(9, 15)).otherwise(True))


def _placed(found: str, between: str, kind: str) -> Column:
    """Each match with the length and the end of the text between it and the one before."""
    return F.transform(found, lambda value, at: F.struct(
        F.lit(kind).alias("kind"), at.alias("at"), F.char_length(F.get(between, at)).alias("gap"),
        value.alias("value"), F.right(F.get(between, at), F.lit(CONTEXT_CHARS)).alias("before")))


def _matches(texts: DataFrame) -> DataFrame:
    """All matches of the formats and of IDENTIFIER (kind null): row, kind, start, end, value, pattern.

    A match starts after the texts between matches and the matches before it.
    """
    formats = {**FORMATS, **SEEDS, "": IDENTIFIER}
    for i, regex in enumerate(formats.values()):
        texts = texts.withColumns({f"found{i}": F.regexp_extract_all("text", F.lit(regex), F.lit(0))})
        texts = texts.withColumn(f"between{i}", F.when(F.size(f"found{i}") > 0, F.split("text", regex, -1)))
    found = [_placed(f"found{i}", f"between{i}", kind) for i, kind in enumerate(formats)]
    rows = saved(texts.select("row", F.inline(F.concat(*found))), "matches")
    order = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.char_length("value")).over(order)
    # The context goes on over earlier matches; each has two characters at least with the text before it.
    earlier = F.collect_list(F.concat("before", F.right("value", F.lit(CONTEXT_CHARS)))).over(
        order.rowsBetween(-CONTEXT_CHARS // 2, -1))
    context = F.right(F.concat(F.array_join(earlier, ""), "before"), F.lit(CONTEXT_CHARS))
    # From the last word with a letter on; without one, the last word.
    words = F.regexp_replace(F.lower(context), GAP, " ")
    pattern = F.rtrim(F.coalesce(F.nullif(F.regexp_extract(words, r"([^ ]*\p{L}[^ \p{L}]*(?: [^ \p{L}]+)* ?)$", 1), F.lit("")),
                                 F.regexp_extract(words, "([^ ]+) ?$", 1)))
    return (rows.select("row", F.nullif("kind", F.lit("")).alias("kind"), (end - F.char_length("value")).alias("start"),
                        end.alias("end"), "value", pattern.alias("pattern"))
            .where(F.coalesce(_valid(F.col("kind"), F.col("value")), F.lit(True))))


def _without_overlaps(spans: DataFrame, named: Column) -> DataFrame:
    """Drop the other spans that share a character with a ``named`` one."""
    order = Window.partitionBy("row").orderBy("start", F.col("kind").asc_nulls_last())
    before = F.max(F.when(named, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(named, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return spans.withColumn("free", named | free).where("free").drop("free")


def _reliable_patterns(spans: DataFrame) -> DataFrame:
    """Patterns that announce one kind: (pattern, as_kind).

    The graph has one edge for each pattern and identifier, however often they meet,
    so its size is that of the distinct pairs and frequent ones do not gather.
    """
    edges = saved(spans.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "graph")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"), F.count("kind").alias("seeds"))
    sizes = saved(sizes.where(F.col("seeds") >= MIN_SEEDS), "pattern-sizes")
    edges = saved(edges.join(sizes.select("pattern"), "pattern"), "seeded-graph")
    known = edges.where("kind is not null").select("value", F.col("kind").alias("as_kind"), F.lit(1.0).alias("trust"))
    seeds = known = saved(known.distinct(), "seeds")
    for _ in range(ROUNDS):
        scored = (edges.join(known, "value").groupBy("pattern", "as_kind").agg(F.sum("trust").alias("trust"))
                  .join(sizes, "pattern").select("pattern", "as_kind", (F.col("trust") / F.col("n")).alias("score")))
        scored = saved(scored, "pattern-scores")
        learnt = (edges.where("kind is null").join(scored.where(F.col("score") >= 0.5), "pattern")
                  .groupBy("value", "as_kind").agg(F.max("score").alias("trust")))
        known = saved(seeds.unionByName(learnt), "known-identifiers")
    best = F.max(F.struct("score", "as_kind")).alias("best")
    return scored.groupBy("pattern").agg(best).where(F.col("best.score") >= RELIABLE).select("pattern", "best.as_kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text of ``docs`` (doc_id, text).

    Returns doc_id and ``found``, an array of (start, rank, kind, end, learnt) in the
    order of start and kind; positions are in code points, the end exclusive.  The
    array is empty for null and empty texts.  Each input row gives one row.
    """
    # Rows are numbered once in a written table, so repeated rows stay apart.
    text = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))  # nothing is found in the others
    texts = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")), "texts")
    spans = _without_overlaps(_matches(texts.where("text is not null")), F.coalesce(F.col("kind").isin(*FORMATS), F.lit(False)))
    spans = saved(_without_overlaps(spans, F.col("kind").isNotNull()), "spans")
    learnt = spans.where("kind is null").join(_reliable_patterns(spans), "pattern")
    every = (spans.where("kind is not null").select("row", "kind", "start", "end", F.lit(False).alias("learnt"))
             .union(learnt.select("row", "as_kind", "start", "end", F.lit(True))))
    span = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank"), "kind", "end", "learnt")
    found = every.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("found"))
    empty = F.array().cast(found.schema["found"].dataType)
    return texts.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("found", empty).alias("found"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a checksum of the spans found by the four formats, and all spans, for every document.

    ``n_secret`` counts keys and what stands where keys do, ``n_found`` the spans of all kinds.
    """
    base = F.filter("found", lambda s: ~s.learnt & s.kind.isin(*FORMATS))
    count = lambda kind: F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, FORMATS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s.kind == "secret")).cast("long").alias("n_secret"),
        F.size("found").cast("long").alias("n_found"))
