"""Personal data: pattern matches, and terms that give a protected person away.

Addresses and numbers are found by patterns. A term that is no such value itself can
still reveal one: if nearly every text that uses the term names the same value, the
term identifies that value. Co-occurrence counts over the whole corpus measure
this, and terms beyond the disclosure threshold are hidden wherever they occur.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import read_documents, with_row_keys
from strata.sources.tables import cut_lineage

_LOCAL = r"[A-Za-z0-9._%+-]"
#: Kind -> (pattern, what a text must hold for a match). The possessive repeats and look-behinds
#: keep a long run of such characters from being tried again from each of its positions.
KINDS: dict[str, tuple[str, str]] = {
    "email": (rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[ -]?[0-9])++", "[0-9]"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
}
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
#: Texts that hold a value between the same characters, so many on each side, count as copies.
CONTEXT = 60
#: A term discloses a value if this many texts that are no copies hold both ...
MIN_CONTEXTS = 3
#: ... and if this share of the documents that use the term name that value.
MIN_SHARE = 0.8
#: Terms in more than this share of the texts with values are counted before they are paired with values.
COMMON_SHARE = 0.001


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda total, i: total
        + F.when(i % 2 == 1, F.substring(digits, -i, F.lit(1)).cast("int")).otherwise(
            (F.substring(digits, -i, F.lit(1)).cast("int") * 2).cast("int") % 10
            + F.when(F.substring(digits, -i, F.lit(1)) >= "5", 1).otherwise(0)
        ),
    )
    return total % 10 == 0


def match_spans(text: Column, pattern: Column, kind: str) -> Column:
    """All matches from left to right with their positions in characters, end exclusive.

    What lies between the matches gives the positions: each starts where the texts
    and matches before it end.
    """
    values, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    walked = F.aggregate(
        F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("at"),
            F.concat(
                done["spans"],
                F.array(
                    F.struct(
                        F.lit(kind).alias("kind"),
                        (done["at"] + F.length(m["gap"])).alias("start"),
                        (done["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("end"),
                        m["value"].alias("value"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return walked


def _valid(kind: str) -> Callable[[Column], Column]:
    """The condition under which a match of the kind's pattern is a value of that kind."""

    def valid(match: Column) -> Column:
        digits = F.regexp_replace(match["value"], "[^0-9]", "")
        if kind == "card":
            return F.length(digits).between(13, 19) & passes_luhn(digits)
        if kind == "phone":
            return F.length(digits).between(9, 15)
        if kind == "ip":
            return match["value"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
        return F.lit(True)

    return valid


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def protected_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card numbers and phone numbers of a text, in this order."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(
        *(
            F.when(
                text.rlike(hint),
                F.filter(match_spans(text, F.lit(pattern), kind), _valid(kind)),
            ).otherwise(F.expr(f"cast(array() as {SPANS})"))
            for kind, (pattern, hint) in KINDS.items()
        )
    )


def _terms(text: Column) -> Column:
    """Distinct lower-cased words of three letters or more."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), lambda w: F.length(w) >= 3)


def _around(text: Column, span: Column) -> Column:
    """Hash of the characters on both sides of a value."""
    first = F.greatest(span["start"] - CONTEXT, F.lit(0))
    return F.xxhash64(F.substring(text, first + 1, span["start"] - first), F.substring(text, span["end"] + 1, F.lit(CONTEXT)))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(term, information) for terms that identify a protected value.

    ``found`` has one row per document with protected values: ``values`` with the
    ``context`` of each, a ``text_id`` that equal texts share, the ``terms`` of the text
    outside the values, and those that stand ``inside`` values only. Copies and near
    copies of a text repeat a context and add no evidence. ``information`` is the
    pointwise mutual information of term and value in bits.
    """
    # Equal texts are counted together before their terms are paired with values.
    texts = found.groupBy("text_id").agg(F.count("*").alias("copies"), F.first("values").alias("values"), F.first("terms").alias("terms"))
    named = texts.select("text_id", "copies", F.inline("values")).groupBy("text_id", "copies", "value").agg(F.min("context").alias("context"))
    frequent = named.groupBy("value").agg(F.sum("copies").alias("n_value"), F.countDistinct("context").alias("contexts"))
    named = named.join(frequent.where(F.col("contexts") >= MIN_CONTEXTS).drop("contexts"), "value")
    # A term in more texts than n_value / MIN_SHARE cannot pass below. Common terms make up most
    # pairs, and there are few: at most the mean number of terms of a text / COMMON_SHARE.
    n_texts = texts.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    uses = texts.select("copies", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("copies").alias("n_seen"))
    common = F.broadcast(cut_lineage(uses.where(F.col("n_seen") > COMMON_SHARE * n_texts)))
    pairs = (
        named.join(texts.select("text_id", "terms"), "text_id")
        .select("value", "n_value", "copies", "context", F.explode("terms").alias("term"))
        .join(common, "term", "left")
        .where(F.coalesce("n_seen", F.lit(0)) * MIN_SHARE <= F.col("n_value"))
        .groupBy("term", "value", "n_value")
        .agg(F.sum("copies").alias("n_both"), F.countDistinct("context").alias("contexts"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
    )
    pairs = cut_lineage(pairs)
    if pairs.isEmpty():
        return pairs.select("term", F.lit(0.0).alias("information"))
    used = docs.select(F.explode(_terms(F.col("text"))).alias("term"), F.lit(1).alias("n"))
    used = used.unionByName(found.select(F.explode("inside").alias("term"), F.lit(-1).alias("n")))
    used = used.join(pairs.select("term").distinct(), "term")
    n_docs = docs.count()
    return (
        pairs.join(used.groupBy("term").agg(F.sum("n").alias("n_term")), "term")
        .where(F.col("n_both") >= MIN_SHARE * F.col("n_term"))
        .withColumn("bits", F.log2(F.col("n_both") * n_docs / (F.col("n_term") * F.col("n_value"))))
        .groupBy("term")
        .agg(F.max("bits").alias("information"))
    )


def _term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, text_id, term_spans) for texts that use disclosing terms, once for rows that repeat id and text."""
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_id"), "text")
    used = rows.select("id", "text_id", F.explode(_terms(F.col("text"))).alias("term")).join(terms.select("term"), "term")
    pattern = used.groupBy(F.col("id").alias("_id"), F.col("text_id").alias("_text")).agg(
        F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.collect_set("term"), "|"), F.lit(r")(?!\p{L})")).alias("pattern")
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_id") == F.col("_text"))
    spans = match_spans(F.col("text"), F.col("pattern"), "term").alias("term_spans")
    return rows.join(pattern, same).select("id", "text_id", spans).dropDuplicates(["id", "text_id"])


def find_disclosures(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): all that is to be hidden in each document.

    Spans are ordered by kind (email, ip, card, phone, term), then by position, and
    kinds may overlap. A null or empty text has none. Every row of ``docs`` gives one row, also
    if its ``doc_id`` is null or repeated.
    """
    docs = docs.select("doc_id", "text")
    spans = cut_lineage(docs.select("doc_id", "text", protected_spans(F.col("text")).alias("spans")).select(
        "doc_id", "spans", F.when(F.size("spans") > 0, F.col("text")).alias("text"), F.xxhash64("text").alias("text_id")
    ))
    found = cut_lineage(
        spans.where("text IS NOT NULL")
        .withColumn("terms", _terms(hide(F.col("text"), F.col("spans"), lambda s: F.lit(" "))))
        .select(
            F.xxhash64("text").alias("text_id"),
            F.transform("spans", lambda s: F.struct(s["value"].alias("value"), _around(F.col("text"), s).alias("context"))).alias("values"),
            "terms",
            F.array_except(_terms(F.col("text")), "terms").alias("inside"),
        )
    )
    terms = cut_lineage(disclosing_terms(docs, found))
    if terms.isEmpty():
        return spans.select("doc_id", "spans")
    extra = _term_spans(docs, terms).withColumnRenamed("text_id", "_text")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_id") == F.col("_text"))
    return spans.join(extra, same, "left").select(
        "doc_id", F.concat("spans", F.coalesce("term_spans", F.expr(f"cast(array() as {SPANS})"))).alias("spans")
    )


def _kind_name(span: Column) -> Column:
    return F.concat(F.lit("<"), span["kind"], F.lit(">"))


def hide(text: Column, spans: Column, mark: Callable[[Column], Column] = _kind_name) -> Column:
    """The text with each span replaced by its mark, the name of its kind; overlapping spans count as one."""
    return F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], -s["end"], s["end"], s["kind"]))),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.when(
            s["start"] >= done["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(
                    done["out"],
                    F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                    mark(s),
                ).alias("out"),
            ),
        ).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with protected values and disclosing terms replaced by the names of their kinds."""
    rows = with_row_keys(docs)
    hidden = find_disclosures(rows.select(F.col("_row").alias("doc_id"), "text")).where(F.size("spans") > 0)
    return (
        rows.join(hidden.select(F.col("doc_id").alias("_row"), F.col("spans").alias("_spans")), "_row", "left")
        .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(hide(F.col("text"), F.col("_spans"))))
        .select(docs.columns)
    )


def disclosure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protected values and disclosing terms of every document, counted and with positions."""
    spans = F.col("spans")
    listed = lambda found: F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter(spans, lambda s: s["kind"] != "term")
    return find_disclosures(read_documents(spark, data_dir)).select(
        "doc_id",
        *(F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
