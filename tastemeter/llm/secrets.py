"""Find secrets in versioned text, reading each distinct content once per rule version.

Every version of a text is addressed by the SHA-256 of its content.  A ledger
keeps, for each content, the spans found by each rule version that has read it.
A run compares addresses first, fetches only texts that lack a rule version, scans
them with the rules they lack, appends the findings, and joins the ledger back to
every path that holds the content.  Everything is built from column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemeter.llm.shared import checkpointed
from tastemeter.sources.tables import append_table, read_if_exists, read_location


@dataclass(frozen=True)
class Rule:
    """A pattern, the group that must be long enough, and the version of the two."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def tag(self) -> str:
        return f"{self.kind}@{self.version}"


#: Rules in the order in which spans with one start are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8),
    # A run that starts at its first AKIA or hex digit is the longest one there, so the
    # shortest accepted length can be part of the pattern.
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<start: bigint, stop: bigint>>"

#: Matches whose places are added up together.  Appending to an array copies it, so a text
#: with very many matches is taken in blocks, which are joined at the end.
BLOCK = 256

#: Up to so many addresses of unread contents (about 10 MB) are sent to every task.
FEW = 100_000


def spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as (start, stop) in code points, stop exclusive.

    The text between matches and the matches themselves give the positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        kept = F.length(piece["part"]) >= rule.least
        return F.struct(stop.alias("at"),
                        F.when(kept, F.concat(done["spans"], found)).otherwise(done["spans"]).alias("spans"))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (done["at"] + s["start"]).alias("start"), (done["at"] + s["stop"]).alias("stop")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    zero, none = F.lit(0).cast("bigint").alias("at"), F.array()
    no_spans, no_blocks = none.cast(SPANS).alias("spans"), none.cast(f"array<{SPANS}>").alias("blocks")

    def placed(pieces: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK)),
            lambda first: F.aggregate(F.slice(pieces, first, BLOCK), F.struct(zero, no_spans), add))
        return F.aggregate(blocks, F.struct(zero, no_blocks), join, lambda done: F.flatten(done["blocks"]))

    # As the element of an array, the pieces are computed once, not once for each block.
    return F.when(text.rlike(rule.pattern), F.transform(F.array(pieces), placed)[0]).otherwise(none.cast(SPANS))


def content_id(text: str | Column) -> Column:
    """Address of a text's content; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def new_entries(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What a run adds to the ledger: (``content``, ``found``: tag of each rule that was lacking, to its spans).

    Only addresses are compared with ``ledger``; texts that it holds with every rule
    version are neither moved nor scanned.  Repeated contents are scanned once.  Null
    texts count as empty; an empty table adds nothing.
    """
    tags = F.array(*[F.lit(rule.tag) for rule in rules])
    bodies = versions.select(content_id(text).alias("content"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    if ledger is None:
        unread = bodies.groupBy("content").agg(F.first("body").alias("body")).withColumn("lacking", tags)
    else:
        known = (ledger.select("content", F.explode(F.map_keys("found")).alias("tag"))
                 .groupBy("content").agg(F.collect_set("tag").alias("known")))
        lacking = F.array_except(tags, F.coalesce("known", F.array().cast("array<string>")))
        missing = checkpointed(bodies.select("content").distinct().join(known, "content", "left")
                               .select("content", lacking.alias("lacking")).filter(F.size("lacking") > 0))
        few = missing.count() <= FEW
        unread = (bodies.join(F.broadcast(missing) if few else missing, "content")
                  .groupBy("content").agg(F.first("body").alias("body"), F.first("lacking").alias("lacking")))
    new = F.filter(F.array(*[
        F.when(F.array_contains("lacking", rule.tag),
               F.struct(F.lit(rule.tag).alias("key"), spans(F.col("body"), rule).alias("value")))
        for rule in rules]), lambda entry: entry.isNotNull())
    return unread.select("content", F.map_from_entries(new).alias("found"))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger after a run: ``ledger`` and the ``new_entries`` of ``versions``.

    A content that rules of later versions read has one row for each such run.
    """
    new = new_entries(versions, ledger, text, rules)
    return new if ledger is None else ledger.unionByName(new)


def update_ledger(versions: DataFrame, location: str, text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger stored at ``location`` lacks, append it there, and return the ledger.

    The table is created by the first run.  A run that is repeated after a stop, or that
    overlaps another, may add an entry twice, which changes no findings.
    """
    spark = versions.sparkSession
    append_table(new_entries(versions, read_if_exists(spark, location), text, rules), location)
    return read_location(spark, location)


def findings(versions: DataFrame, ledger: DataFrame, keys: tuple[str, ...] = ("doc_id",),
             text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Join the ledger back to every version.

    One row per version: ``keys`` and ``secrets``, an array of (start, rank, stop,
    kind) by start, then in the order of ``rules``; empty where nothing was found.
    """
    by_rule = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                                 F.col("found")[rule.tag].alias("spans")) for rank, rule in enumerate(rules)])
    hits = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.col("rank").alias("rank"), s["stop"].alias("stop"), F.col("kind").alias("kind")))
    found = (ledger.select("content", F.inline(F.filter(by_rule, lambda r: F.size(r["spans"]) > 0)))
             .groupBy("content", "rank", "kind").agg(F.first("spans").alias("spans"))
             .groupBy("content").agg(F.sort_array(F.flatten(F.collect_list(hits))).alias("secrets")))
    return (versions.select(*keys, content_id(text).alias("content"))
            .join(found, "content", "left")
            .select(*keys, F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType))
                    .alias("secrets")))


def redacted(text: Column, secrets: Column) -> Column:
    """The text with each found span replaced by ``[secret]``; overlapping spans become one."""
    def cut(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], s["stop"]).alias("at"),
            F.when(new, F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                                 F.lit("[secret]"))).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.when(F.size(secrets) > 0, F.aggregate(
        secrets, start, cut, lambda done: F.concat(
            done["out"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)
