"""Secret scans over every version of every file, each distinct content scanned once per rule version.

Contents are addressed by their SHA-256. A stored ledger lists which contents were scanned with which version
of which rule, and what was found. A run scans only what the ledger lacks, adds that, and joins the findings
back to all paths that hold or held the content. Everything here is Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.sources.store import TableStore

FINDING = "struct<rule:string,start:int,end:int>"
#: Findings of one text are listed in chunks of this size, since adding to a list copies it.
CHUNK = 512


@dataclass(frozen=True)
class Rule:
    """``pattern``: a Java regular expression without zero-length matches. Matches count, leftmost first and
    apart from each other, if ``keep`` (a group number and its least length) holds. Give a changed rule a new
    ``version``: contents are then scanned again for that rule only."""

    name: str
    version: int
    pattern: str
    keep: tuple[int, int]

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", (2, 6)),
    Rule("access", 1, r"AKIA[A-Z0-9]+", (0, 20)),
    Rule("hex", 1, r"[0-9a-f]{24,}", (0, 24)),
)


def content_id(text: Column) -> Column:
    """The address of a content: SHA-256 of its UTF-8 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often and in whatever loops ``use`` has it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_chunks(items: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK)),
                       lambda at: F.slice(items, at, CHUNK))


def findings(text: Column, rule: Rule) -> Column:
    """array<struct<rule, start, end>> of a rule's matches in a text; code points from 0, end not included.

    Splitting at the matches gives the lengths between them, which place each match in the text.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.keep[0]))
    gaps = F.split(text, rule.pattern, -1)
    parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(matches, F.length).alias("size"),
                         F.transform(kept, F.length).alias("kept"))
    none = F.array().cast(f"array<{FINDING}>")

    def place(done: Column, part: Column) -> Column:
        at = done["at"] + part["gap"]
        end = at + F.coalesce(part["size"], F.lit(0))
        hit = F.array(F.struct(F.lit(rule.name).alias("rule"), at.alias("start"), end.alias("end")))
        found = F.when(part["kept"] >= rule.keep[1], F.concat(done["found"], hit)).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def place_chunk(done: Column, chunk: Column) -> Column:
        return F.aggregate(chunk, F.struct(done["at"].alias("at"), none.alias("found")), place, lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["found"], F.array(new["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{FINDING}>>").alias("found"))
    spans = _once(parts, lambda p: F.aggregate(_in_chunks(p), start, place_chunk, lambda done: F.flatten(done["found"])))
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


class Ledger:
    """What was scanned: (``blob``, ``scanned`` rule keys, ``found``), a batch of rows added by each run."""

    TABLE = "secret_scans"

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def read(self) -> DataFrame | None:
        return self.store.read(self.TABLE)

    def scan(self, versions: DataFrame, text_col: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Scans the contents of ``versions`` (with their ``blob``) that the ledger lacks; returns the ledger."""
        text = F.coalesce(F.col(text_col), F.lit(""))
        known = self.read()
        if known is None:
            todo = versions.select("blob", text.alias("text"), F.array().cast("array<string>").alias("had"))
        else:
            had = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("had"))
            todo = versions.select("blob", text.alias("text")).join(had, "blob", "left")
            todo = todo.withColumn("had", F.coalesce("had", F.array().cast("array<string>")))
        keys = F.array(*[F.lit(r.key) for r in rules])
        todo = todo.withColumn("scanned", F.array_except(keys, "had")).where(F.size("scanned") > 0)
        # one copy of each content: copies are dropped in each task before any text is moved
        todo = todo.dropDuplicates(["blob"])
        found = F.concat(*[F.when(F.array_contains("scanned", r.key), findings(F.col("text"), r))
                           .otherwise(F.array().cast(f"array<{FINDING}>")) for r in rules])
        return self.store.append(self.TABLE, todo.select("blob", "scanned", found.alias("found")))


def with_secrets(docs: DataFrame, ledger: Ledger, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                 out: str = "found", blob: str = "blob") -> DataFrame:
    """Each row of ``docs``, repeated rows included, with the address of its content and what was found in it.

    ``out`` lists the matches of the given rule versions by start, then in the order of ``rules``. Null and
    empty texts have none. Contents scanned before by these rule versions aren't scanned again. Columns of
    ``docs`` named like the new ones are replaced.
    """
    versions = docs.withColumn(blob, content_id(F.col(text_col)))
    scans = ledger.scan(versions.select(F.col(blob).alias("blob"), F.col(text_col).alias("text")), "text", rules)
    rule = F.col("f.rule")
    lookup = lambda pairs: F.element_at(F.create_map(*[F.lit(x) for kv in pairs for x in kv]), rule)
    hits = (scans.where(F.size("found") > 0).select("blob", "scanned", F.explode("found").alias("f"))
            .where(rule.isin([r.name for r in rules]))
            .where(F.array_contains("scanned", lookup([(r.name, r.key) for r in rules]))).select("blob", "f").distinct())
    by_blob = hits.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
        F.col("f.start").alias("start"), lookup([(r.name, i) for i, r in enumerate(rules)]).alias("order"),
        F.col("f.end").alias("end"), rule.alias("rule")))).alias(out))
    found = F.transform(F.col(out), lambda f: F.struct(f["rule"].alias("rule"), f["start"].alias("start"), f["end"].alias("end")))
    by_blob = by_blob.select(F.col("blob").alias(blob), found.alias(out))
    return versions.drop(out).join(by_blob, blob, "left").withColumn(
        out, F.coalesce(F.col(out), F.array().cast(f"array<{FINDING}>")))


def scan_secrets(docs: DataFrame, ledger: Ledger, text_col: str = "text", path_col: str = "doc_id",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(``path_col``, ``blob``, ``found``) for each row of ``docs``, as ``with_secrets`` has them."""
    return with_secrets(docs.select(path_col, text_col), ledger, text_col, rules).select(path_col, "blob", "found")


def redacted(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """``text`` with each found span replaced by ``mark``; spans that overlap are replaced as one."""
    strings = F.array().cast("array<string>")

    def cut_chunk(done: Column, chunk: Column) -> Column:
        # only the stretch of text that the chunk's spans reach is searched for each of them
        reach = F.greatest(done["at"], F.array_max(F.transform(chunk, lambda f: f["end"])))
        start = F.struct(done["at"].alias("at"), F.substring(text, done["at"] + 1, reach - done["at"]).alias("near"),
                         strings.alias("out"))

        def cut(new: Column, f: Column) -> Column:
            between = F.substring(new["near"], new["at"] - done["at"] + 1, f["start"] - new["at"])
            out = F.when(f["start"] >= new["at"], F.concat(new["out"], F.array(F.concat(between, F.lit(mark)))))
            return F.struct(F.greatest(new["at"], f["end"]).alias("at"), new["near"].alias("near"),
                            F.coalesce(out, new["out"]).alias("out"))

        return F.aggregate(chunk, start, cut, lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["out"], F.array(F.array_join(new["out"], ""))).alias("out")))

    start = F.struct(F.lit(0).alias("at"), strings.alias("out"))
    return _once(found, lambda spans: F.aggregate(_in_chunks(spans), start, cut_chunk, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))))
