"""Secret scans that never read the same text twice, in DataFrame operations only.

Every version of a document is known by its content hash. A ledger lists which rules have read
which contents and what they found, so a scan reads only contents and rule versions that it hasn't
met, once however many documents hold them, and findings are joined back to all those documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickertide.llm.tables import written


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; those whose ``group`` has ``least`` characters or more count.

    ``hint`` must match every text that has a finding. A changed rule gets a new ``version``.
    """

    kind: str
    pattern: str
    hint: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


_KEYWORD = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?"""
_PEM = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
_JWT = r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"

RULES = (
    Rule("assign", f"{_KEYWORD}([A-Za-z0-9+/_.=-]+)", f"{_KEYWORD}[A-Za-z0-9+/_.=-]{{12}}", group=1, least=12),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14}", least=18),
    Rule("hex", "[0-9a-f]{16,}", "[0-9a-f]{16}", least=16),
    Rule("pem", _PEM, _PEM),
    Rule("jwt", _JWT, _JWT),
)


def _matches(rule: Rule) -> Column:
    """The rule's matches in order, each with the lengths of the text before it, of it, and of its value.

    The text is cut at the matches; the last part has no match behind it.
    """
    between, whole = F.split("text", rule.pattern, -1), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    parts = F.arrays_zip(between.alias("between"), whole.alias("whole"), value.alias("value"))

    def lengths(part: Column, at: Column) -> Column:
        counts = F.length(part["value"]) >= rule.least
        return F.struct(
            F.lit(rule.name).alias("rule"), at.alias("at"), F.length(part["between"]).alias("before"), F.length(part["whole"]).alias("size"), counts.alias("counts")
        )

    none = F.expr("CAST(array() AS array<struct<rule: string, at: int, before: int, size: int, counts: boolean>>)")
    return F.when(F.array_contains("unseen", rule.name) & F.col("text").rlike(rule.hint), F.transform(parts, lengths)).otherwise(none)


@dataclass(frozen=True)
class Ledger:
    """What has been scanned (blob, rule) and found (blob, rule, start, end)."""

    scanned: DataFrame | None = None
    findings: DataFrame | None = None

    def scan(self, docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> Ledger:
        """The ledger after reading the documents' (doc_id, text) contents that a rule hasn't read."""
        versions = _versions(docs)
        new = versions.groupBy("blob").agg(F.min("copy").alias("copy"))
        new = new.withColumn("unseen", F.array(*[F.lit(r.name) for r in rules]))
        if self.scanned is not None:
            seen = self.scanned.groupBy("blob").agg(F.collect_set("rule").alias("seen"))  # one entry for each rule
            new = new.join(seen, "blob", "left").withColumn("unseen", F.array_except("unseen", F.coalesce("seen", F.array().cast("array<string>"))))
            new = new.filter(F.size("unseen") > 0).drop("seen")
        new = written(new, "unseen")
        read = versions.join(new, ["blob", "copy"]).select("blob", F.concat(*[_matches(r) for r in rules]).alias("matches"))
        # Repeated rows have the same copy number, so a text may have been read more than once.
        read = read.filter(F.size("matches") > 0).dropDuplicates(["blob"]).select(F.col("blob"), F.inline("matches"))
        # A row for each match: a running sum of lengths gives its place, however many a text has.
        end = F.sum(F.col("before").cast("long") + F.coalesce("size", F.lit(0))).over(Window.partitionBy("blob", "rule").orderBy("at"))
        findings = read.withColumn("end", end).filter("counts").select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end")
        findings = written(findings, "findings")
        scanned = new.select("blob", F.explode("unseen").alias("rule"))
        if self.scanned is not None:
            scanned, findings = self.scanned.unionByName(scanned), self.findings.unionByName(findings)
        return Ledger(scanned, findings)

    def save(self, folder: str) -> None:
        """Write the ledger to a new ``folder`` for later scans."""
        self.scanned.write.parquet(f"{folder}/scanned")
        self.findings.write.parquet(f"{folder}/findings")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Ledger:
        """The ledger saved in ``folder``."""
        return cls(spark.read.parquet(f"{folder}/scanned"), spark.read.parquet(f"{folder}/findings"))


def _versions(docs: DataFrame) -> DataFrame:
    """Each document's text, its content hash, and a number that tells copies apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumns({"blob": F.sha2("text", 256), "copy": F.xxhash64("doc_id")})


def secrets_by_document(docs: DataFrame, ledger: Ledger, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document (doc_id, text) with the secrets that the ledger has for its content.

    Returns for each input row doc_id, blob and spans: an array of (start, place, end, kind), by
    start and then by the rule's place in ``rules``; start and end count characters, end exclusive.
    Only findings of the given rules' versions are listed. A NULL text counts as empty and has none;
    repeated rows each have theirs. Other columns are ignored.
    """
    place = F.create_map(*[x for k, r in enumerate(rules) for x in (F.lit(r.name), F.struct(F.lit(k).alias("place"), F.lit(r.kind).alias("kind")))])
    named = ledger.findings.withColumn("of", place[F.col("rule")]).filter("of IS NOT NULL")
    spans = named.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "of.place", "end", "of.kind"))).alias("spans"))
    return _versions(docs).select("doc_id", "blob").join(spans, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )
