"""Personal data in texts: mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns with their checks (octets, Luhn digits, number of digits) give the base spans, which always stay.
Generators of high recall then propose further spans, also overlapping ones: addresses with "[at]", numbers in
unusual groups, phone numbers without a country.  Boosted trees judge each proposal by its format and by the text
around it.  What they should find is what the strict patterns miss, so they learn from checked spans written in
such other ways where they stand, against proposals that cannot be what they look like; thresholds per kind are
calibrated on documents held out for it.

Everything is Spark SQL.  Trees are applied as nested conditions to the proposals of a row, so a text is neither
moved nor joined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A match starts where a run of its characters starts, or where the last match ended: nothing in between can be
# the leftmost start.  Possessive quantifiers keep long runs from being tried again and again.
NAME = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:(?<!{NAME})|\G){NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BROAD = {
    "email": rf"(?<!{NAME}){NAME}++ ?(?:@|\[at\]|\(at\)) ?[A-Za-z0-9-]++(?:(?: ?\.| ?\. (?=[a-z])| ?(?:\[dot\]|\(dot\)) ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,4}(?: ?\. ?[0-9]{1,4}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{3,6}){2,4}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-])?\(?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ ./-][0-9]{3,4}(?![0-9])",
}
HINTS = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|credit|pay", "phone": "tel|phone|call|fax|mobile"}
# Elements that running values are computed over at a time, and characters of a text that are cut out together.
PART, CUT = 128, 4096
SPAN = "struct<kind:string,start:int,end:int,text:string,before:string,after:string>"


@dataclass(frozen=True)
class SpanModel:
    """The trees as one SQL expression of an array `f`, and the least score per kind that selects a span."""

    score: str = "0.0"
    thresholds: dict[str, float] = field(default_factory=dict)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes(kind: str, text: Column) -> Column:
    """Whether a match of a strict pattern is what it looks like."""
    if kind == "ip":
        return ~F.exists(F.split(text, r"\."), lambda part: ~part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        # From the right, every second digit counts twice, less nine if that exceeds nine.
        digits = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d: d.cast("int"))
        doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
        return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return F.lit(True)


def _sound(m: Column) -> Column:
    """Whether a proposal can be what its format says.  Chance alone makes others like it pass."""
    text, digits = m["text"], F.length(_digits(m["text"]))
    # Thousands in groups, as in 12 500 000, and rows of years or parts of longer numbers.
    amount = text.rlike(r"^(?:[1-9][0-9]{0,2}(?:[ .][0-9]{3})+|[0-9]{4}(?:[ ./-][0-9]{4})+)$")
    return (
        F.when(m["kind"] == "email", text.rlike("[A-Za-z]{2}$"))
        .when(m["kind"] == "ip", _passes("ip", F.regexp_replace(text, " ", "")))
        .when(m["kind"] == "card", digits.between(13, 19) & _passes("card", text))
        .otherwise(_passes("phone", text) & ~amount)
    )


def _rewritten(m: Column) -> Column:
    """A checked span in ways that its strict pattern misses.  A phone number is also missed as it is, if another
    number follows."""
    text, digits = m["text"], _digits(m["text"])
    dotted = F.regexp_replace(text, r"\.(?=[^@]*$)", " [dot] ")
    national = F.regexp_replace(text, r"^\+[0-9]{1,3}[ .-]*", "")
    return (
        F.when(m["kind"] == "email", F.array(F.regexp_replace(dotted, "@", " [at] "), F.regexp_replace(text, "@", "(at)"), F.regexp_replace(text, "@", " @ ")))
        .when(m["kind"] == "ip", F.array(*(F.regexp_replace(text, r"\.", dot) for dot in (" . ", ". "))))
        .when(m["kind"] == "card", F.array(*(F.regexp_replace(digits, "([0-9]{4})(?=[0-9]{3})", f"$1{mark}") for mark in "./")))
        .otherwise(F.array(text, F.substring(text, 2, 1 << 30), national, F.regexp_replace(F.regexp_replace(national, r"[()]", ""), "[ -]+", ".")))
    )


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches in order, as structs of kind, start, end, text, before and after; positions count characters."""
    def located(own: Column) -> Column:
        return F.transform(own["found"], lambda match, i: F.struct(
            F.lit(kind).alias("kind"), (own["ends"][i] - F.length(match)).alias("start"), own["ends"][i].alias("end"), match.alias("text"),
            F.right(own["pieces"][i], F.lit(24)).alias("before"), F.left(own["pieces"][i + 1], F.lit(12)).alias("after")))

    def with_ends(own: Column) -> Column:
        lengths = F.transform(own["found"], lambda match, i: F.length(own["pieces"][i]) + F.length(match))
        return _let(F.struct(own["found"].alias("found"), own["pieces"].alias("pieces"), _running(lengths, lambda a, b: a + b).alias("ends")), located)

    return _let(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("pieces")), with_ends)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of whole numbers all values up to it combined, as in a running total.

    The array is cut into parts, and their own running values are combined with those of the parts before.  Growing one
    array value by value would copy all of it for each.
    """
    none = F.array().cast("array<int>")

    def grown(part: Column) -> Column:
        return F.aggregate(part, none, lambda own, value: F.array_append(own, F.when(F.size(own) == 0, value).otherwise(combine(F.try_element_at(own, F.lit(-1)), value))))

    def joined(both: Column) -> Column:
        return F.flatten(F.transform(both["parts"], lambda part, i: F.when(i == 0, part).otherwise(
            F.transform(part, lambda value: combine(both["before"][i - 1], value)))))

    def cut(whole: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(PART))
        return F.transform(begins, lambda begin: grown(F.slice(whole, begin, PART)))

    def with_totals(parts: Column) -> Column:
        totals = grown(F.transform(parts, lambda part: F.try_element_at(part, F.lit(-1))))
        return _let(F.struct(parts.alias("parts"), totals.alias("before")), joined)

    return _let(values, lambda whole: F.when(F.size(whole) == 0, none).otherwise(_let(cut(whole), with_totals)))


def _spans(text: Column, patterns: dict[str, str], checked: bool) -> Column:
    """Matches of all kinds.  Most texts have none of a kind, which one look with its own pattern tells."""
    empty = F.array().cast(f"array<{SPAN}>")
    found = []
    for kind, pattern in patterns.items():
        own = _matches(text, kind, pattern)
        found.append(F.when(text.rlike(pattern), F.filter(own, lambda m: _passes(kind, m["text"])) if checked else own).otherwise(empty))
    return F.concat(*found)


def _features(m: Column) -> Column:
    """Format and context of a proposal, without the checks."""
    text, before, after = m["text"], F.lower(m["before"]), m["after"]
    hint = F.lit(False)
    for kind, words in HINTS.items():
        hint = hint | ((m["kind"] == kind) & before.rlike(words))
    values = [
        *(m["kind"] == kind for kind in KINDS[:3]), F.length(text), F.length(_digits(text)),
        F.length(F.regexp_replace(text, r"[^ ().\[\]/-]", "")), text.startswith("+"),
        before.rlike(r"[\p{L}0-9]$"), after.rlike(r"^[\p{L}0-9]"), hint,
    ]
    return F.array(*(v.cast("double") for v in values))


def with_spans(documents: DataFrame) -> DataFrame:
    """`documents` (text, …) with `base`, the checked spans, and `proposed`, the others with their features."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.withColumn("base", _spans(text, STRICT, checked=True))
    proposed = F.transform(_spans(text, BROAD, checked=False), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), _features(m).alias("f"), _sound(m).alias("sound")))
    return rows.withColumn("proposed", proposed)


def _overlaps(m: Column, spans: Column) -> Column:
    return F.exists(spans, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))


def _free(proposed: Column, base: Column) -> Column:
    """The proposals that overlap no base span.

    In the order of their starts, a proposal overlaps a base span before it if any of these ends after its start, and one
    after it if any of those starts before its end.
    """
    far = F.lit(2**31 - 1)
    place = lambda m, i: F.struct(m["start"].alias("start"), m["end"].alias("end"), i.alias("i"))
    ordered = F.array_sort(F.concat(F.transform(base, lambda m: place(m, F.lit(-1))), F.transform(proposed, place)))

    def apart(own: Column) -> Column:
        free = F.filter(own["ordered"], lambda m, n: (m["i"] >= 0) & (own["ends"][n] <= m["start"]) & (own["starts"][F.size(own["ordered"]) - 1 - n] >= m["end"]))
        return F.transform(free, lambda m: proposed[m["i"]])

    def with_bounds(places: Column) -> Column:
        ends = F.transform(places, lambda m: F.when(m["i"] < 0, m["end"]).otherwise(0))
        starts = F.reverse(F.transform(places, lambda m: F.when(m["i"] < 0, m["start"]).otherwise(far)))
        return _let(F.struct(places.alias("ordered"), _running(ends, F.greatest).alias("ends"), _running(starts, F.least).alias("starts")), apart)

    return F.when((F.size(proposed) == 0) | (F.size(base) == 0), proposed).otherwise(_let(ordered, with_bounds))


def _examples(documents: DataFrame) -> DataFrame:
    """(doc_id, kind, f, label, weight): rewritten checked spans, which count as one per span, and unsound proposals."""
    rows = with_spans(documents.select("doc_id", "text")).select("doc_id", "base", F.filter("proposed", lambda m: ~m["sound"]).alias("unsound"))
    failed = F.transform(_free(F.col("unsound"), F.col("base")), lambda m: F.struct(m["kind"].alias("kind"), m["f"].alias("f"), F.lit(None).cast(SPAN).alias("span")))
    checked = F.transform("base", lambda m: F.struct(m["kind"].alias("kind"), F.lit(None).cast("array<double>").alias("f"), m.alias("span")))
    found = rows.select("doc_id", F.explode(F.concat(failed, checked)).alias("e")).select("doc_id", "e.*")
    ways = F.when(F.col("span").isNull(), F.array(F.lit(None).cast("string"))).otherwise(_rewritten(F.col("span")))
    written = found.withColumn("ways", ways).select("*", (1 / F.size("ways")).alias("weight"), F.explode("ways").alias("way"))
    start = F.length("span.before")
    place = F.struct(start.alias("start"), (start + F.length("way")).alias("end"))
    own = F.filter(_spans(F.concat("span.before", "way", "span.after"), BROAD, checked=False), lambda p: (p["kind"] == F.col("kind")) & _overlaps(p, F.array(place)))
    features = F.when(F.col("span").isNull(), F.array("f")).otherwise(F.transform(own, _features))
    return written.select("doc_id", "kind", F.explode(features).alias("f"), F.col("span").isNotNull().cast("double").alias("label"), "weight")


def _condition(lines: list[str]) -> str:
    """A tree's printed branches as nested SQL conditions; consumes `lines`."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return line.removeprefix("Predict:").strip() + "D"
    _, feature, _, limit = line.removeprefix("If (").rstrip(")").split()
    low = _condition(lines)
    lines.pop(0)
    return f"if(f[{feature}] <= {limit}D, {low}, {_condition(lines)})"


def fit(documents: DataFrame, precision: float = 0.95) -> SpanModel:
    """Learn which proposals to accept from all `documents` (doc_id, text).

    Four fifths of them train the trees, the rest calibrates the thresholds: a kind accepts scores from
    which on the given share of examples are personal data.  Kinds without checked spans add nothing.
    """
    trained = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(5)) > 0
    # Examples that look alike are counted and learned from as one of their joint weight.
    alike = _examples(documents).groupBy("kind", "f", "label", "weight", trained.alias("trained")).count()
    rows = alike.withColumn("weight", F.col("weight") * F.col("count")).persist()
    points = rows.where("trained").select(array_to_vector("f").alias("features"), "label", "weight")
    score = "1.0D"
    if points.select("label").distinct().count() == 2:
        trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight").fit(points)
        parts = [f"{weight}D * {_condition(tree.toDebugString.splitlines()[1:])}" for tree, weight in zip(trees.trees, trees.treeWeights)]
        score = f"1 / (1 + exp(-2 * ({' + '.join(parts)})))"
    bins = rows.where("not trained").groupBy("kind", F.floor(F.expr(score) * 50).alias("bin")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("hits")).collect()
    rows.unpersist()
    thresholds = {}
    for kind in KINDS:
        n = hits = 0
        for row in sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["bin"]):
            n, hits = n + row["n"], hits + row["hits"]
            if hits >= precision * n:
                thresholds[kind] = row["bin"] / 50
    return SpanModel(score, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """`documents` (text, …) with `base` and `spans`, arrays of structs of kind, start and end in order.

    `spans` has the base spans and the accepted sound proposals that overlap none of them.  Positions count characters
    from 0 and the end is exclusive.  A null text has no spans.
    """
    rows = with_spans(documents.select(F.struct("*").alias("row"), "text"))
    sound = rows.select("row", "base", F.filter("proposed", lambda m: m["sound"]).alias("sound"))
    rows, free = sound, _free(F.col("sound"), F.col("base"))
    score = model.score.replace("f[", "m.f[")
    scored = F.expr(f"transform(free, m -> struct(m.kind as kind, m.start as start, m.end as end, {score} as score))")
    rows = rows.select("row", "base", free.alias("free")).select("row", "base", scored.alias("scored"))
    accepted = F.filter("scored", lambda m: F.coalesce(*(
        F.when(m["kind"] == kind, m["score"] >= model.thresholds.get(kind, 2.0)) for kind in KINDS)))
    return rows.select("row.*", _ordered(F.col("base")).alias("base"), _ordered(F.concat(_ordered(F.col("base")), _ordered(accepted))).alias("spans"))


def _ordered(spans: Column) -> Column:
    """Kind, start and end of spans, by kind as in `KINDS` and then by position."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda m: F.struct(F.array_position(kinds, m["kind"]), m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """`documents` with each span in `text` replaced by its kind in angle brackets, as in <email>.

    Spans that overlap are replaced together, under the kind of the first.
    """
    found = find_personal_data(documents.select(F.struct("*").alias("whole"), "text"), model)
    by_place = F.array_sort(F.transform("spans", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))))
    # Texts are cut into short stretches first, since finding a place in a long one takes a walk from its beginning.
    stretches = F.transform(F.sequence(F.lit(1), F.length("text") + 1, F.lit(CUT)), lambda begin: F.substring(F.col("text"), begin, F.lit(CUT)))

    def joined(own: Column) -> Column:
        def between(begin: Column, end: Column) -> Column:
            first = F.floor(begin / CUT).cast("int")
            near = F.array_join(F.slice(own["stretches"], first + 1, F.floor(end / CUT).cast("int") - first + 1), "")
            return F.substring(near, begin - first * CUT + 1, end - begin)

        def part(m: Column, i: Column) -> Column:
            covered = F.when(i == 0, 0).otherwise(own["ends"][F.greatest(i - 1, F.lit(0))])
            return F.when(m["start"] >= covered, F.concat(between(covered, m["start"]), F.lit("<"), m["kind"], F.lit(">"))).otherwise("")

        rest = between(F.try_element_at(own["ends"], F.lit(-1)), F.length("text"))
        return F.concat(F.array_join(F.transform(own["spans"], part), ""), rest)

    ends = _let(by_place, lambda spans: F.struct(spans.alias("spans"), _running(F.transform(spans, lambda m: m["end"]), F.greatest).alias("ends")))
    cleaned = _let(F.struct(ends["spans"].alias("spans"), ends["ends"].alias("ends"), stretches.alias("stretches")), joined)
    text = F.when(F.size("spans") > 0, cleaned).otherwise(F.col("text"))
    columns = [text.alias("text") if name == "text" else F.col("whole")[name].alias(name) for name in documents.columns]
    return found.select(*columns)
