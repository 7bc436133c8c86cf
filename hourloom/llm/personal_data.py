"""Personal data in texts, and the words that give it away.

Patterns find email and IP addresses, card and phone numbers; these are the
protected entities.  Corpus co-occurrence then tells how strongly a nearby
word, such as a name, reveals one of them: its disclosure is the pointwise
mutual information of word and entity as a part of the entity's own
information content, 1 for a word that is only ever seen beside it.  Words
over a threshold are generalised to what they are, words over a higher one
are removed, wherever they stand in the corpus.

A word needs evidence from contexts that differ, so that copies of one
passage do not make all its words revealing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.arrays import bound, pieces, placed_matches
from hourloom.plans.workspace import stored

#: Patterns by kind.  They match as their plain forms do, but never try a run of characters twice.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Four numbers of at most 255, with any leading zeros.
IP_PARTS = r"^(?:(?:^|\.)0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?=\.|$)){4}$"
WORD = r"[\p{L}\p{M}\p{N}]++"
TOKEN = "|".join([KINDS["email"], KINDS["phone"], KINDS["ip"], KINDS["card"], WORD])
REMOVED = "[removed]"


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(IP_PARTS)
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)

    def luhn(done: Column, digit: Column) -> Column:
        doubled = digit.cast("int") * (1 + done["odd"])
        add = done["sum"] + doubled - F.when(doubled > 9, 9).otherwise(0)
        return F.struct(add.alias("sum"), (1 - done["odd"]).alias("odd"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("odd"))
    checked = F.aggregate(F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])"), start, luhn, lambda done: done["sum"] % 10 == 0)
    return F.when(F.length(digits).between(13, 19), checked).otherwise(False)


def _is_entity(token: Column) -> Column:
    """Whether a token of ``TOKEN`` is a protected entity and not a word or plain number."""
    number = F.when(token.startswith("+"), _is_valid("phone", token)).when(token.contains("."), _is_valid("ip", token))
    return F.when(token.contains("@"), True).when(
        token.rlike("^[0-9+]") & (F.length(token) > 6), number.otherwise(_is_valid("card", token))
    ).otherwise(False)


def _term(token: Column) -> Column:
    return F.xxhash64(F.lower(token))


def revealing_terms(
    docs: DataFrame,
    text_col: str = "text",
    reach: int = 5,
    disclosure: float = 0.95,
    least_contexts: int = 4,
    certainty_bits: int = 10,
) -> DataFrame:
    """``term`` (a word's hash) and its greatest ``disclosure`` of any entity, where that is enough.

    A word is near an entity when at most ``reach`` words lie between its
    side of the entity and it.  The words must be unlikely to meet there by
    chance: there are ``least_contexts`` distinct ones, their evidence
    exceeds the size of the corpus by ``certainty_bits``, and no single
    context gives over half of it.  In scripts without spaces a run of letters is one word.
    """
    tokens = F.regexp_extract_all(text_col, F.lit(TOKEN), F.lit(0))
    words = docs.select(F.explode(F.transform(F.filter(tokens, lambda t: ~_is_entity(t)), _term)).alias("term"))
    vocabulary = stored(words.groupBy("term").agg(F.count(F.lit(1)).alias("times")), "vocabulary")

    def mentions(found: Column) -> Column:
        """Every entity with the words around it."""
        marked = F.transform(found, lambda t, i: F.struct(t.alias("token"), i.alias("at"), _is_entity(t).alias("entity")))

        def around(all_: Column) -> Column:
            def context(entity: Column) -> Column:
                first = F.greatest(entity["at"] - reach, F.lit(0))
                near = F.slice(all_, first + 1, entity["at"] - first + 1 + reach)
                near = F.transform(F.filter(near, lambda t: ~t["entity"]), lambda t: _term(t["token"]))
                return F.struct(_term(entity["token"]).alias("entity"), near.alias("near"))

            return F.transform(F.filter(all_, lambda t: t["entity"]), context)

        return bound(marked, around)

    suspect = docs.filter(F.col(text_col).rlike("@|[0-9]{2}|[0-9][ .-][0-9]"))
    seen = suspect.select(F.explode(mentions(tokens)).alias("m")).select("m.entity", "m.near", F.explode("m.near").alias("term"))
    # The least hash of two other words in a row stands for the context: near copies mostly share it.
    def couple(a: Column, b: Column) -> Column:
        return F.when((a != F.col("term")) & (b != F.col("term")), F.xxhash64(a, b))

    context = F.array_min(F.zip_with("near", F.slice("near", 2, 2 * reach + 1), couple))
    pairs = seen.groupBy("entity", "term", context.alias("context")).agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(
        pairs.groupBy("entity", "term").agg(
            F.sum("n").alias("near"), F.max("n").alias("most"), F.count(F.lit(1)).alias("contexts")
        ),
        "co_occurrence",
    )
    beside = pairs.groupBy("entity").agg(F.sum("near").alias("beside"))
    varied = pairs.filter((F.col("contexts") >= least_contexts) & (2 * F.col("most") <= F.col("near")))
    total = F.lit(float(vocabulary.agg(F.sum("times")).first()[0] or 1))
    content = F.log2(total / F.col("beside"))
    share = 1 - F.log2(F.greatest(F.col("times") / F.col("near"), F.lit(1.0))) / content
    known = varied.join(beside, "entity").join(vocabulary, "term")
    known = known.filter((content > 0) & (F.col("contexts") * content >= F.log2(total) + certainty_bits))
    return known.groupBy("term").agg(F.max(share).alias("disclosure")).filter(F.col("disclosure") >= disclosure)


def find_personal_data(docs: DataFrame, text_col: str = "text", terms: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``findings``: an array of ``kind``, ``start``, ``end`` and ``disclosure``.

    Entities come first, by kind and place, then the revealing terms
    (``terms``, by default those of ``docs`` itself) as kind ``term``.
    Places are code points with an exclusive end.  A null text counts as
    empty; repeated rows stay; a column named ``findings`` is replaced.
    """
    rows = _with_terms(docs, text_col, revealing_terms(docs, text_col) if terms is None else terms)
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,disclosure:double>>")

    def span(kind: str, match: Column, disclosure: Column) -> Column:
        ends = match["start"].alias("start"), match["end"].alias("end")
        return F.struct(F.lit(kind).alias("kind"), *ends, disclosure.alias("disclosure"))

    def of_kind(kind: str) -> Column:
        found = F.filter(placed_matches(text, KINDS[kind]), lambda m: _is_valid(kind, m["match"]))
        spans = F.transform(found, lambda m: span(kind, m, F.lit(1.0)))
        return F.when(text.rlike(KINDS[kind]), spans).otherwise(none)

    found = F.transform(placed_matches(text, TOKEN), lambda m: span("term", m, _disclosure(m["match"])))
    revealing = F.filter(found, lambda s: s["disclosure"].isNotNull())
    findings = F.concat(*map(of_kind, KINDS), F.when(F.col("terms").isNotNull(), revealing).otherwise(none))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "findings"]
    return rows.select(*kept, findings.alias("findings"))


def _disclosure(token: Column) -> Column:
    """What a token reveals by the row's ``terms``, null for all other tokens."""
    return F.when(~_is_entity(token), F.try_element_at(F.col("terms"), _term(token)))


def _with_terms(docs: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """Each row as ``row``, with ``terms``: the revealing terms in its text, or null."""
    terms = stored(terms, "revealing_terms")
    digest = F.sha2(F.col(text_col), 256)
    tokens = F.regexp_extract_all(text_col, F.lit(TOKEN), F.lit(0))
    each = docs.select(digest.alias("digest"), F.explode(F.array_distinct(F.transform(tokens, _term))).alias("term"))
    held = each.join(terms, "term").groupBy("digest", "term").agg(F.max("disclosure").alias("disclosure"))
    held = held.groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("terms"))
    held = stored(held, "revealing_terms")  # its known size spares the texts a shuffle where it is small
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), digest.alias("digest"))
    return rows.join(held, "digest", "left").select("row", "terms")


def sanitise(docs: DataFrame, text_col: str = "text", terms: DataFrame | None = None, remove_at: float = 0.99) -> DataFrame:
    """``docs`` with entities replaced by their kind and revealing terms generalised or removed.

    A term that discloses ``remove_at`` or more is removed; others become
    ``[number]``, ``[name]`` (capitalised) or ``[word]``.  Where entities of
    two kinds overlap, the kind listed first goes first and the rest is
    judged anew.
    """
    rows = _with_terms(docs, text_col, revealing_terms(docs, text_col) if terms is None else terms)
    text = F.col(f"row.`{text_col}`")

    def replaced(now: Column, pattern: str, by: Callable[[Column], Column]) -> Column:
        def joined(part: Column) -> Column:
            return F.concat(part["gap"], F.when(part["match"].isNull(), "").otherwise(by(part["match"])))

        return F.array_join(F.transform(pieces(now, pattern), joined), "")

    def general(token: Column) -> Column:
        known = _disclosure(token)
        shape = F.when(token.rlike("^[0-9]"), "[number]").when(token.rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
        return F.when(known >= remove_at, REMOVED).when(known.isNotNull(), shape).otherwise(token)

    for kind, pattern in KINDS.items():
        clean = replaced(text, pattern, lambda m, kind=kind: F.when(_is_valid(kind, m), f"[{kind}]").otherwise(m))
        rows = rows.withColumn("text", F.when(text.rlike(pattern), clean).otherwise(text))
        text = F.col("text")
    clean = F.when(F.col("terms").isNotNull(), replaced(text, TOKEN, general)).otherwise(text)
    return rows.select(*[clean.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of all documents: counts by kind, a digest of the entities and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    entities = F.filter("findings", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *counts, F.sha2(listed(entities), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans")
    )
