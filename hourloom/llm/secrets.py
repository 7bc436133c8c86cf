"""Secrets in texts, judged by who else holds them.

Patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings; every such match is a secret.  Long tokens of mixed
letters and digits are only candidates.  The hash of every value is counted
over the whole corpus by distinct repositories and owners: values that many
owners hold are copied examples, those that few hold look live.  Only
candidates that look live are added to the secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.arrays import placed_matches, replace_spans
from hourloom.plans.workspace import stored

#: Each kind, in the order that breaks ties: its pattern, the group that holds the value and the value's least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"[A-Za-z0-9_-]{24,}", 0, 24),
}
ALWAYS = ("assign", "access", "hex")
#: A token mixes upper and lower case and digits.
MIXED = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
PLACEHOLDER = "[secret]"


def _matches(text: Column, kind: str) -> Column:
    """Start, end (exclusive), kind and value hash of every match, in order and in code points."""
    pattern, group, least = KINDS[kind]

    def value(match: Column) -> Column:
        return F.regexp_extract(match["match"], pattern, group)

    def fits(match: Column) -> Column:
        long_enough = F.length(value(match)) >= least
        return long_enough & value(match).rlike(MIXED) if kind == "opaque" else long_enough

    def span(match: Column) -> Column:
        order = F.lit(list(KINDS).index(kind))
        return F.struct(match["start"].alias("start"), order.alias("order"), match["end"].alias("end"), F.xxhash64(value(match)).alias("value"))

    found = F.transform(F.filter(placed_matches(text, pattern), fits), span)
    return F.when(text.rlike(pattern), found).otherwise(F.expr("array()")).cast(_SPANS)


_SPANS = "array<struct<start:long,order:int,end:long,value:long>>"


def find_secrets(
    docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source", few_owners: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Documents with a match and their ``secrets``; and the documents without one.

    ``secrets`` is an array of ``start``, ``kind``, ``end``, ``value`` (a
    hash), ``owners``, ``repositories`` and ``live``, by start and then
    kind; it may be empty.  A value is live when at most ``few_owners``
    distinct owners hold it, where a null owner or repository counts as
    one.  Rows keep all their columns, and repeated rows are separate.
    """
    text = F.coalesce(text_col, F.lit(""))
    suspect = text.rlike(KINDS["assign"][0])
    for kind in ("access", "hex", "opaque"):
        suspect |= text.rlike(KINDS[kind][0])
    found = F.array_sort(F.concat(*[_matches(text, kind) for kind in KINDS]))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    owner = F.xxhash64(F.col(owner_col).cast("string")).alias("owner")
    repository = F.xxhash64(F.col(repository_col).cast("string")).alias("repository")
    hits = stored(
        docs.filter(suspect).select(row, owner, repository, found.alias("found"), F.monotonically_increasing_id().alias("number")), "secrets"
    )
    each = hits.select("number", "owner", "repository", F.explode("found").alias("span"))
    held = each.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.count(F.lit(1)))
    held = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    # A repository belongs to one owner, so its counts add up.
    held = held.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    judged = each.withColumn("value", F.col("span.value")).join(held, "value")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("span.order") + 1)
    live = F.col("owners") <= few_owners
    secret = F.struct("span.start", "span.order", kind.alias("kind"), "span.end", "value", "owners", "repositories", live.alias("live"))
    secrets = judged.filter(live | kind.isin(*ALWAYS)).groupBy("number").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    kept = hits.join(secrets, "number", "left")
    none = F.expr("array()").cast(secrets.schema["secrets"].dataType)
    return kept.select("row", F.coalesce("secrets", none).alias("secrets")), docs.filter(~suspect)


def redact_secrets(docs: DataFrame, text_col: str = "text", **options: str | int) -> DataFrame:
    """``docs`` with every secret replaced by a placeholder; overlapping ones by a single one."""
    hits, clean = find_secrets(docs, text_col, **options)
    redacted = replace_spans(F.col(f"row.`{text_col}`"), F.col("secrets"), PLACEHOLDER)
    columns = [redacted.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return hits.select(*columns).union(clean)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of all documents: counts by kind, a digest of the certain ones and all spans.

    The corpus names no repositories, so each document counts as its own.
    """
    hits, clean = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*ALWAYS))
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in ALWAYS]
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    found = hits.select(
        "row.doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), live.alias("n_live")
    )
    none = [F.lit(0).cast("long").alias(f"n_{kind}") for kind in ALWAYS]
    return found.union(
        clean.select("doc_id", *none, F.sha2(F.lit(""), 256), F.lit(""), F.lit(0).cast("long"))
    )
