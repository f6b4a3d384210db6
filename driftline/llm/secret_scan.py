"""Find credentials in texts, scanning every distinct content once.

A ledger keeps, for each content hash and rule version, what was found.
A run scans only pairs that the ledger lacks and joins the findings back to
all documents with that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.session import new_output_dir

LEDGER_SCHEMA = "blob string, rule string, version int, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose capture group ``group``
    has at least ``least`` characters.  Raise ``version`` with any change."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


# Patterns of the three kinds of secret, and the least length of a secret part.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run of hex digits is matched whole, so its least length can be part of the pattern.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def _spans(rule: Rule, text: Column) -> Column:
    """Start and end of every match, in code points.  The lengths of the
    pieces between matches and of the matches add up to the positions."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.transform(F.split(text, rule.pattern, -1), F.length)

    def place(found: Column, step: Column) -> Column:
        start = found["at"] + step["gap"]
        end = start + F.length(step["match"])
        part = F.regexp_extract(step["match"], rule.pattern, rule.group) if rule.group else step["match"]
        span = F.struct(start.alias("start"), end.alias("end"))
        kept = F.when(F.length(part) >= rule.least, F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast("array<struct<start: int, end: int>>")
    zipped = F.transform(F.sequence(F.lit(1), F.size(matches)),
                         lambda i: F.struct(F.element_at(pieces, i).alias("gap"), F.element_at(matches, i).alias("match")))
    folded = F.aggregate(zipped, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda x: x["spans"])
    return F.when(text.rlike(rule.pattern), folded).otherwise(none)


def scan_unseen(blobs: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the pairs of blob and rule version not in ``ledger``.

    ``blobs`` has ``doc_id`` (unique), ``blob`` (content hash) and ``text``.
    """
    # One document stands for each content; only ids and hashes are grouped.
    first = blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    due = first.select("*", F.explode(F.array(*[F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"))
                                                for r in rules])).alias("r")).select("blob", "doc_id", "r.*")
    if ledger is not None:
        due = due.join(ledger.select("blob", "rule", "version"), ["blob", "rule", "version"], "left_anti")
    due = due.groupBy("doc_id").agg(F.collect_set("rule").alias("due"))
    found = blobs.join(due.hint("shuffle_hash"), "doc_id").select(
        "blob", *[F.when(F.array_contains("due", r.kind), _spans(r, F.col("text"))).alias(r.kind) for r in rules])
    return found.select("blob", F.explode(F.array(*[
        F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"), F.col(r.kind).alias("spans"))
        for r in rules])).alias("r")).select("blob", "r.*").where("spans is not null")


def find_secrets(docs: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text", ledger: DataFrame | None = None,
                 ledger_dir: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: ``doc_id`` and ``found``, an array of
    (start, order of the rule, kind, end) in code points, end exclusive,
    sorted by start and then by rule.

    ``ledger`` holds what earlier runs wrote; new rows go to ``ledger_dir``, a
    new folder (by default under the shared folder), to be read with the old
    ones next time.  Contents known under the rules' versions are not scanned.

    Null text is empty and holds nothing.  A document id may be null or repeat
    with other texts (earlier versions of a file): there is a row for each.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(doc_text), F.lit(""))
    paths = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    # Versions of one path differ in content, so both together name a row.
    named = paths.select(F.struct("doc_id", "blob").alias("doc_id"), "blob", "text")
    out = ledger_dir or new_output_dir(spark, "secret-ledger")
    scan_unseen(named, ledger, rules).write.parquet(out)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(out)
    known = known if ledger is None else known.unionByName(ledger.select("blob", "rule", "version", "spans"))
    current = [(F.col("rule") == r.kind) & (F.col("version") == r.version) for r in rules]
    order = F.coalesce(*[F.when(c, F.lit(i)) for i, c in enumerate(current)])
    findings = (known.where(order.isNotNull() & (F.size("spans") > 0))
                .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set(F.transform("spans", lambda s: F.struct(
                    s["start"].alias("start"), order.alias("rank"), F.col("rule").alias("kind"), s["end"].alias("end")))))).alias("found")))
    return paths.select("doc_id", "blob").join(findings, "blob", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(findings.schema["found"].dataType)).alias("found"))


def secret_report(docs: DataFrame, **options) -> DataFrame:
    """Counts and digests per document: ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (SHA-256 of the written spans) and ``spans`` (the spans
    themselves as ``kind:start:end``, comma-joined)."""
    found = find_secrets(docs, **options)
    written = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
                        F.sha2(written, 256).alias("base_sha256"), written.alias("spans"))


def mask_secrets(docs: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text", mask: str = "[secret]",
                 **options) -> DataFrame:
    """The documents with every secret replaced by ``mask``; all columns stay.

    Overlapping secrets are masked as one.  Document ids must be unique;
    rows without an id are returned as they are.
    """
    found = (find_secrets(docs, doc_id=doc_id, doc_text=doc_text, **options).where(F.size("found") > 0)
             .select(F.col("doc_id").alias("_secret_doc"), F.col("found").alias("_found")))
    text = F.col(doc_text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= done["at"], F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["out"], F.coalesce(gap, F.lit(""))).alias("out"))

    masked = F.aggregate("_found", start, cut, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))
    joined = docs.join(found, docs[doc_id] == found["_secret_doc"], "left")
    return joined.select(*[F.when(F.col("_found").isNull(), text).otherwise(masked).alias(c) if c == doc_text else docs[c]
                           for c in docs.columns])
