"""Personal data in texts: what strict rules confirm, and what looks and reads like it.

Strict rules find e-mail addresses, network addresses, card numbers and phone numbers. Looser
patterns propose more spans, which may overlap. Boosted trees learn from the confirmed ones which
formats and which words before them speak for personal data, and so also find a mistyped card number
or an address written with "(at)". They never see the rules' own checks, such as a card's check
digit. A threshold for each kind is calibrated on documents that the trees haven't learnt from.

Everything runs as DataFrame expressions and Spark ML in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.staging import stage
from tablesync.workspace import new_run_dir

#: The kinds of personal data, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Before the kind of a span that the trees found and no rule confirms.
LIKELY = "likely_"

_LOCAL = "[A-Za-z0-9._%+-]"
# A match starts where the one before ended, or where no longer one could start. Together with
# possessive quantifiers that keeps the search linear in texts made of one endless word.
_FRESH = r"(?:\G|(?<!{}))"
#: Strict patterns: each finds the leftmost spans that don't overlap.
STRICT = {
    "email": _FRESH.format(_LOCAL) + _LOCAL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _FRESH.format("[0-9]") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns for the same kinds.
LOOSE = {
    "email": _FRESH.format(_LOCAL) + _LOCAL + r"++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)*+",
    "ip": r"(?<![0-9])[0-9]++(?:[.:][0-9]++){2,}+",
    "card": r"(?<![0-9])[0-9](?:[\x20./-]?[0-9]){11,}+",
    "phone": r"(?<![0-9+(])[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}
_ANYTHING = r"[0-9@]|[(\[]at[)\]]"
_UP_TO_255 = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"

#: Words that often stand before personal data, or before numbers that are none.
HINTS = (
    "mail|contact|kontakt|contacto",
    "phone|call|mobile|fax|telefon|téléphone|teléfono",
    "card|credit|visa|karte|carte|tarjeta|payment",
    "address|host|server|login|adresse|dirección",
    "version|license|order|isbn|page|chapter|date|lizenz|licence|licencia",
)
#: Characters before a span in which such words count.
CONTEXT = 40

_SPANS = "array<struct<kind:string,start:int,end:int,match:string,before:string>>"
#: The share of confirmed spans that a threshold must keep among those above it.
PRECISION = 0.9


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern with their place in code points and the text before them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["match"].alias("match"), F.right(piece["gap"], F.lit(CONTEXT)).alias("before")
        )
        found = F.when(piece["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found")), add)["found"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _holds(span: Column) -> Column:
    """Whether a match of a strict pattern passes the check of its kind."""
    match, n = span["match"], F.length(_digits(span["match"]))
    return (
        F.when(span["kind"] == "ip", match.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$"))
        .when(span["kind"] == "card", F.when(n.between(14, 19), F.call_function("luhn_check", _digits(match))).otherwise(False))
        .when(span["kind"] == "phone", n.between(10, 15))
        .otherwise(True)
    )


def _features(span: Column) -> Column:
    """The format of a span and the words before it, as small whole numbers."""
    match, digits, before = span["match"], _digits(span["match"]), F.lower(span["before"])
    values = [
        *(span["kind"] == k for k in KINDS),
        F.length(digits),
        F.length(match) - F.length(digits),
        F.size(F.split(match, "[^A-Za-z0-9]+")),
        F.coalesce(F.left(digits, F.lit(1)).try_cast("int"), F.lit(-1)),
        match.startswith("+"),
        match.contains("@"),
        before.rlike(r"[\p{L}0-9]$"),
        *(before.rlike(f"(?:{words})") for words in HINTS),
    ]
    return F.array(*(F.least(v.cast("int"), F.lit(24)).cast("double") for v in values))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _proposed(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """For each document its confirmed spans, and the features of all proposed ones."""
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))

    def found(patterns: dict[str, str]) -> Column:
        # Most texts hold neither a digit nor an at sign.
        return F.when(F.col("text").rlike(_ANYTHING), F.concat(*(_spans(F.col("text"), k, p) for k, p in patterns.items()))).otherwise(F.array().cast(_SPANS))

    spans = rows.select("id", F.filter(found(STRICT), _holds).alias("confirmed"), found(LOOSE).alias("loose"))
    return spans.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.transform("confirmed", lambda s: s.dropFields("match", "before")).alias("confirmed"),
        F.transform(
            "loose",
            lambda s: F.struct(
                s["kind"].alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                F.exists("confirmed", lambda c: _overlap(s, c)).alias("taken"),
                F.exists("confirmed", lambda c: _overlap(s, c) & (s["kind"] == c["kind"])).alias("label"),
                _features(s).alias("features"),
            ),
        ).alias("loose"),
    )


def _learnt(proposed: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Trees trained on every proposed span, and the least score of a likely one for each kind.

    Spans with equal features are one weighted row, so what is learnt from stays small however many
    documents there are. Without both confirmed and other spans there is nothing to learn."""
    spans = proposed.select((F.xxhash64("id") % 5 == 0).alias("calibrates"), F.explode("loose").alias("span"))
    rows = spans.groupBy("calibrates", "span.kind", "span.features", F.col("span.label").cast("double").alias("label")).agg(F.count("*").cast("double").alias("n"))
    rows = stage(rows.coalesce(1), new_run_dir(proposed.sparkSession, "span-features")).withColumn("features", array_to_vector("features"))
    learning = rows.where("not calibrates")
    if learning.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=3, maxBins=32, stepSize=0.3, weightCol="n", seed=1).fit(learning)
    scored = model.transform(rows.where("calibrates")).select("kind", "label", "n", vector_to_array("probability")[1].alias("score"))
    higher = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    precise = scored.withColumn("share", F.sum(F.col("label") * F.col("n")).over(higher) / F.sum("n").over(higher)).where(F.col("share") >= PRECISION)
    return model, {r.kind: r.least for r in precise.groupBy("kind").agg(F.min("score").alias("least")).collect()}


def personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its identifier and ``spans``, an array of ``kind``, ``start`` and ``end``
    (code points, end exclusive) by start, then kind.

    Kinds are ``email``, ``ip``, ``card`` and ``phone`` where a rule confirms the span, and the same
    with ``likely_`` before them where only the trees speak for it. Likely spans overlap neither
    confirmed ones nor each other: the one with the highest score stays. Null and empty texts have no
    spans; rows that repeat an identifier are judged each on its own; an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    proposed = stage(_proposed(docs, id_column, text), new_run_dir(spark, "personal-data"))
    listed = "array<struct<kind:string,start:int,end:int>>"
    likely = spark.createDataFrame([], f"row long, likely {listed}")
    if learnt := _learnt(proposed):
        model, least = learnt
        open_spans = proposed.select("row", F.explode(F.filter("loose", lambda s: ~s["taken"])).alias("span")).select("row", "span.*")
        scored = model.transform(open_spans.withColumn("features", array_to_vector("features"))).withColumn("score", vector_to_array("probability")[1])
        enough = reduce(lambda a, b: a | b, ((F.col("kind") == k) & (F.col("score") >= s) for k, s in least.items()), F.lit(False))
        ranked = scored.where(enough).groupBy("row").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("rank"), "start", "end", "kind"))).alias("ranked"))
        likely = ranked.select("row", F.aggregate("ranked", F.array().cast(listed), _add_if_free).alias("likely"))
    place = F.array(*(F.lit(k) for k in (*KINDS, *(LIKELY + k for k in KINDS))))
    spans = F.concat("confirmed", F.coalesce("likely", F.array().cast(listed)))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return proposed.join(likely, "row", "left").select(
        F.col("id").alias(id_column), F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")
    )


def _add_if_free(kept: Column, span: Column) -> Column:
    """``kept`` with another likely span, if it overlaps none of them."""
    named = F.struct(F.concat(F.lit(LIKELY), span["kind"]).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))
    return F.when(F.exists(kept, lambda k: _overlap(k, span)), kept).otherwise(F.concat(kept, F.array(named)))


def redacted(text: str, spans: list) -> str:
    """A text with each of its spans replaced by the kind in square brackets."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at : span["start"]], f"[{span['kind'].removeprefix(LIKELY)}]"]
            at = span["end"]
    return "".join(out) + text[at:]
