"""Secret scanning with an incremental ledger of content-addressed texts.

A text's address is the SHA-256 of its content, so every version of every
document that holds the same text is one blob.  The ledger remembers which rule
versions have seen which blobs; a scan reads only the unseen pairs, stores what
it finds, and joins findings back to every document of the blob.  Changing a
rule's version rescans for that rule alone.

Spans count code points and exclude their end.  Edge cases: a NULL text is an
empty one.  Repeated rows each get the findings.  An empty table gives an empty
result.  Extra columns are carried along by ``redact_documents``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.session import new_run_dir

# Private-use characters that mark matches while they are located; a text's own
# are replaced by a third one, which no rule matches.
MATCH, VALUE, OTHER = "", "", ""


@dataclass(frozen=True)
class Rule:
    """Matches of ``lead`` followed by ``value``; those whose value is shorter
    than ``least`` characters are dropped."""

    kind: str
    value: str
    lead: str = ""
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


_KEY_LINE = r"-----{} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
BASE_RULES = (
    Rule("assign", r"[A-Za-z0-9+/_.=-]+", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    # Up to the END line, header lines included; without one, as far as headers and key data go.
    Rule("private_key", _KEY_LINE.format("BEGIN") + r"(?:(?:[^-]|-(?!----))*+" + _KEY_LINE.format("END")
         + r"|(?:\s*+[A-Za-z][A-Za-z-]*+:\x20[^\n]*+\n)*+[A-Za-z0-9+/=\s]*+)", version=2),
    Rule("named_key", r"[A-Za-z0-9+/_.=-]+", r"""(?i:(?:secret|access|account|private|signing|encryption)[_-]?(?:access[_-]?)?key)["']?\x20*[:=]\x20*["']?""", 6),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _lengths(text: Column, rule: Rule) -> Column:
    """Lengths of a text's parts, in turn outside and inside a match, with that of the value."""
    marked = F.regexp_replace(text, f"({rule.lead})({rule.value})", f"{MATCH}$1{VALUE}$2{MATCH}")
    return F.transform(F.split(marked, MATCH), lambda part: F.struct(
        F.length(F.replace(part, F.lit(VALUE), F.lit(""))).alias("size"),
        (F.length(part) - F.instr(part, VALUE)).alias("value")))


def scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, kind, start, end) of every match.

    ``blobs`` has blob, text and todo, the keys of the rules to apply.
    """
    marks = F.contains("text", F.lit(MATCH)) | F.contains("text", F.lit(VALUE))
    text = F.when(marks, F.translate("text", MATCH + VALUE, OTHER * 2)).otherwise(F.col("text"))
    parts = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                               F.when(F.array_contains("todo", r.key), _lengths(text, r)).alias("parts")) for r in rules])
    upto = Window.partitionBy("blob", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (blobs.select("blob", F.explode(parts).alias("found")).where("size(found.parts) > 1")
            .select("blob", "found.kind", "found.least", F.posexplode("found.parts"))
            .withColumn("end", F.sum("col.size").over(upto))
            .where("pos % 2 = 1 AND col.value >= least")
            .select("blob", "kind", (F.col("end") - F.col("col.size")).alias("start"), "end"))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def content_address(text: Column | str) -> Column:
    return F.sha2(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), 256)


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at path ``ledger`` has not seen; returns the findings for ``rules``.

    Findings are stored before the pairs count as seen, so a stopped run is
    simply repeated.  (blob, kind, start, end), without repeats.
    """
    spark = docs.sparkSession
    seen = _stored(spark, f"{ledger}/seen", "blob string, rules array<string>")
    keys = F.array(*[F.lit(r.key) for r in rules])
    done = seen.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    unseen = (docs.select(content_address("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
              .groupBy("blob").agg(F.first("text").alias("text")).join(done, "blob", "left")
              .withColumn("todo", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))))
              .where("size(todo) > 0"))
    rule_key = F.element_at(F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.key)]), F.col("kind"))
    scan(unseen, rules).withColumn("rule", rule_key).write.mode("append").parquet(f"{ledger}/findings")
    (docs.select(content_address("text").alias("blob")).distinct().join(done, "blob", "left")
     .withColumn("rules", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))))
     .where("size(rules) > 0").select("blob", "rules").write.mode("append").parquet(f"{ledger}/seen"))
    found = _stored(spark, f"{ledger}/findings", "blob string, kind string, start long, end long, rule string")
    return found.where(F.col("rule").isin([r.key for r in rules])).select("blob", "kind", "start", "end").distinct()


def find_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
                 id_col: str = "doc_id") -> DataFrame:
    """One row per document: id and ``found``, its findings as (start, place of the rule, end, kind) in order.

    Without a ``ledger`` path the scan starts a fresh one in the shared folder.
    """
    findings = update_ledger(docs, ledger or new_run_dir(docs.sparkSession, "secret-ledger"), rules)
    return docs.select(F.col(id_col), content_address("text").alias("blob")).join(_by_blob(findings, rules), "blob", "left")


def _by_blob(findings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    place = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    return findings.groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "end", "kind"))).alias("found"))


def redact_documents(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
                     mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span, or run of overlapping spans, replaced by ``mask``."""
    findings = _by_blob(update_ledger(docs, ledger or new_run_dir(docs.sparkSession, "secret-ledger"), rules), rules)
    # Parts between spans: each starts where the furthest span so far has ended.
    def step(state, span):
        cut = F.struct(state["at"].alias("from"), (span["start"] - state["at"]).alias("size"))
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["cuts"], F.array(cut))).otherwise(state["cuts"]).alias("cuts"),
            F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(F.array().cast("array<struct<from:bigint,size:bigint>>").alias("cuts"), F.lit(0).cast("long").alias("at"))
    cuts = findings.select("blob", F.aggregate("found", start, step).alias("cuts"))
    pieces = F.transform("cuts.cuts", lambda c: F.substring(F.col("doc.text"), (c["from"] + 1).cast("int"), c["size"].cast("int")))
    rest = F.expr("substring(doc.text, cast(cuts.at AS int) + 1)")
    clean = F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(
        F.concat(F.array_join(F.transform(pieces, lambda p: F.concat(p, F.lit(mask))), ""), rest))
    # The document travels as one value, so that its columns may have any name.
    return (docs.select(F.struct("*").alias("doc"), content_address("text").alias("blob")).join(cuts, "blob", "left")
            .select(*[clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))
