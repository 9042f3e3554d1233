"""Find and redact personal data with patterns and boosted trees.

Generators propose spans: four strict kinds that are always redacted, and
loose ones that catch anything of a similar shape.  A loose span is redacted if
there is evidence for it: a word before it that announces personal data, the
usual form of a phone number, or the same data elsewhere in strict form.
Boosted trees learn from the announced numbers which forms personal data has,
and decide about those without evidence.  Everything runs as column expressions;
the trees become one as well, so a document never leaves its row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.shared import saved, whole_text

# Kinds in the order in which spans that start together are listed.  Look-behinds let a match start
# only where the whole run starts, which keeps long runs of digits or letters linear.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "number": r"(?<![0-9])(?<![0-9][\x20().-])[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
    "spelled_email": r"(?i)\b[a-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[a-z0-9-]{1,64}(?:\x20?[(\[]dot[)\]]\x20?[a-z0-9-]{1,64}){1,8}",
}
KINDS = list(BASE_PATTERNS | LOOSE_PATTERNS)
OCTETS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
CUES = (
    r"(?i)\b(?:(?:tele|cell)?phone|tel|call|fax|mobile|e?mail|contact|card|account|passport|address|born|ssn|iban)"
    r"(?:\W+(?:number|no|nr|is|at|on))?\W*$"
)
PHONE_FORM = r"^[0-9]{3}[)\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$"
DATE_FORM = r"^(?:(?:19|20)[0-9]{2}[.\x20-][0-9]{1,2}[.\x20-][0-9]{1,2}|[0-9]{1,2}[.\x20-][0-9]{1,2}[.\x20-](?:19|20)[0-9]{2})(?![0-9])"
CONTEXT = 24
PIECE = 256
FEATURES = ["digits", "length", "groups", "letters", "brackets", "glued"]


def located(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern as structs of kind, start, end and value, in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), values.alias("value"))
    nothing = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
    walked = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        lambda sofar, part: F.struct(
            (sofar["at"] + F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
            F.when(
                part["value"].isNotNull(),
                F.array_append(
                    sofar["spans"],
                    F.struct(
                        F.lit(kind).alias("kind"),
                        (sofar["at"] + F.length(part["gap"])).alias("start"),
                        (sofar["at"] + F.length(part["gap"]) + F.length(part["value"])).alias("end"),
                        part["value"].alias("value"),
                    ),
                ),
            ).otherwise(sofar["spans"]).alias("spans"),
        ),
    )
    return F.when(text.rlike(pattern), walked["spans"]).otherwise(nothing)


def is_valid(span: Column) -> Column:
    """Whether a match of a strict pattern is personal data of its kind."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (
        F.when(span["kind"] == "email", True)
        .when(span["kind"] == "ip", span["value"].rlike(OCTETS))
        .when(span["kind"] == "card", (F.length(digits) <= 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", F.length(digits).between(9, 15))
        .otherwise(False)
    )


def plain(value: Column) -> Column:
    """A number's digits, or an e-mail address as it is when not spelled out."""
    address = F.regexp_replace(F.regexp_replace(value, r"(?i)\x20?[(\[]at[)\]]\x20?", "@"), r"(?i)\x20?[(\[]dot[)\]]\x20?", ".")
    return F.when(value.rlike("[A-Za-z]"), F.lower(address)).otherwise(F.regexp_replace(value, "[^0-9]", ""))


def with_context(pieces: Column, span: Column) -> Column:
    """A span with the text just before it and the character after it.

    ``pieces`` is the text cut every ``PIECE`` code points.  A position in the whole text
    is only found by walking there from its beginning, which adds up over many spans.
    """
    piece = lambda number: F.coalesce(F.get(pieces, number.cast("int")), F.lit(""))
    here = F.floor(span["start"] / PIECE)
    near = F.concat(piece(here - 1), piece(here))
    at = span["start"] - F.greatest(here - 1, F.lit(0)) * PIECE
    return F.struct(
        *[span[name].alias(name) for name in ("kind", "start", "end", "value")],
        F.substring(near, (F.greatest(at - CONTEXT, F.lit(0)) + 1).cast("int"), F.least(at, F.lit(CONTEXT)).cast("int")).alias("before"),
        F.substring(piece(F.floor(span["end"] / PIECE)), span["end"] % PIECE + 1, F.lit(1)).alias("after"),
    )


def described(span: Column, strict: Column, known: Column) -> Column:
    """A span with its evidence and the format features that the trees see.

    ``known`` holds the plain strict data of the text, a bar after each, so that one
    search tells whether any of it ends with the span.  The features leave out the cue
    word before a span, so that the trees recognise data that lacks it.
    """
    start, end, value, before = span["start"], span["end"], span["value"], span["before"]
    around = F.concat(F.substring(before, -1, 1), F.lit(" "), span["after"])
    features = {
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")),
        "length": end - start,
        "groups": F.size(F.split(value, "[^0-9]+")),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "brackets": value.rlike(r"[()\[\]]"),
        "glued": around.rlike(r"[\p{L}0-9]"),
    }
    cued = before.rlike(CUES) & ~features["glued"] & (~value.rlike(DATE_FORM) | before.rlike(r"(?i)\bborn\b"))
    number = (
        features["digits"].between(7, 19) & ~features["glued"]
        & (cued | value.rlike(PHONE_FORM) | F.contains(known, F.concat(plain(value), F.lit("|"))))
    )
    evident = F.when(span["kind"] == "spelled_email", plain(value).rlike(r"\.[a-z]{2,}$")).otherwise(number)
    return F.struct(
        span["kind"].alias("kind"), start.alias("start"), end.alias("end"), strict.alias("strict"),
        cued.alias("cued"), (strict | evident).alias("evident"),
        *[features[name].cast("double").alias(name) for name in FEATURES],
    )


def touches(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def propose(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``proposed``: valid strict spans, and loose ones that touch none of them."""
    text = F.col("__text")
    found = docs.select(*columns, whole_text().alias("__text"))
    found = found.withColumns({f"__{k}": located(text, p, k) for k, p in (BASE_PATTERNS | LOOSE_PATTERNS).items()})
    found = found.withColumn("__strict", F.filter(F.concat(*[f"__{kind}" for kind in BASE_PATTERNS]), is_valid))
    found = found.withColumn(
        "__loose",
        F.filter(
            F.concat(*[f"__{kind}" for kind in LOOSE_PATTERNS]),
            lambda span: ~F.exists("__strict", lambda other: touches(span, other)),
        ),
    )
    plain_data = F.array_distinct(F.transform("__strict", lambda span: F.concat(plain(span["value"]), F.lit("|"))))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    found = found.withColumns({
        "__known": F.array_join(plain_data, ""),
        "__pieces": F.when(F.size("__strict") + F.size("__loose") > 0, pieces),
    })
    found = found.withColumns({
        name: F.transform(name, lambda span: with_context(F.col("__pieces"), span)) for name in ("__strict", "__loose")
    })
    proposed = F.concat(
        F.transform("__strict", lambda span: described(span, F.lit(True), F.col("__known"))),
        F.transform("__loose", lambda span: described(span, F.lit(False), F.col("__known"))),
    )
    return found.select(*columns, proposed.alias("proposed"))


def tree_column(node, value: Column) -> Column:
    """A fitted regression tree as a conditional expression over the features of ``value``."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = tree_column(node.leftChild(), value), tree_column(node.rightChild(), value)
    return F.when(value[FEATURES[split.featureIndex()]] <= float(split.threshold()), left).otherwise(right)


def fitted_score(examples: DataFrame, trees: int, depth: int) -> Callable[[Column], Column]:
    """Fit boosted trees on weighted ``examples`` and return their score as a function of a span."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=5, weightCol="spans").fit(vectors)
    fitted = [(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    return lambda span: sum((weight * tree_column(root, span) for root, weight in fitted), F.lit(0.0))


def calibrated(scores: list[tuple[float, float, int]], precision: float) -> float:
    """Lowest threshold above which the share of personal spans is at least ``precision``.

    ``scores`` has a score, the personal spans expected with it and all spans with it.
    """
    threshold, personal, total = math.inf, 0.0, 0
    for score, positives, count in sorted(scores, reverse=True):
        personal, total = personal + positives, total + count
        if personal >= precision * total:
            threshold = score
    return threshold


def learn(proposed: DataFrame, trees: int, depth: int, precision: float) -> Callable[[Column], Column]:
    """Learn from all numbers which spans to redact.

    Only some personal numbers follow a cue word.  How many do is known from the
    strict ones; loose numbers of a form that follows one as often are personal
    as well, however many there are.  Numbers of the same form are one example that
    weighs as much as all of them.  Without enough numbers, the spans with evidence
    are redacted.
    """
    spans = proposed.select(F.explode("proposed").alias("span")).select("span.*")
    numbers = spans.where(F.col("kind").isin("card", "phone", "number"))
    forms = numbers.groupBy("strict", F.col("cued").cast("double").alias("label"), *FEATURES).agg(F.count("*").alias("spans"))
    forms = saved(forms, "personal-data-forms")
    counts = {(strict, label): count for strict, label, count in forms.groupBy("strict", "label").agg(F.sum("spans")).collect()}
    if min(counts.get(group, 0) for group in ((True, 1.0), (False, 1.0), (False, 0.0))) < 20:
        return lambda span: span["evident"]
    usual = counts[True, 1.0] / (counts[True, 1.0] + counts.get((True, 0.0), 0))
    loose = forms.where("not strict")
    score = fitted_score(loose, trees, depth)
    by_score = loose.withColumn("score", F.round(score(F.struct(*FEATURES)), 6)).groupBy("score")
    scores = [(value, cued / usual, count) for value, cued, count in by_score.agg(F.sum(F.col("label") * F.col("spans")), F.sum("spans")).collect()]
    threshold = calibrated(scores, precision)
    return lambda span: span["evident"] | ((span["kind"] == "number") & (F.round(score(span), 6) >= threshold))


def find_personal_data(docs: DataFrame, columns: list[str], trees: int = 10, depth: int = 3,
                       precision: float = 0.95) -> DataFrame:
    """Return the named ``columns`` and ``spans``: kind, start and end of all personal data in ``text``.

    NULL and empty texts have no spans.  Spans are sorted by start, then kind.
    """
    proposed = saved(propose(docs, columns), "personal-data-proposals")
    is_personal = learn(proposed, trees, depth, precision)
    order = F.create_map(*[F.lit(part) for i, kind in enumerate(KINDS) for part in (kind, i)])
    chosen = F.transform(
        F.filter("proposed", is_personal),
        lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = F.transform(F.sort_array(chosen), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return proposed.select(*columns, spans.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    walked = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda sofar, s: F.struct(
            F.greatest(sofar["at"], s["end"]).alias("at"),
            F.when(s["start"] < sofar["at"], sofar["out"])
            .otherwise(F.concat(sofar["out"], F.substring(text, sofar["at"] + 1, s["start"] - sofar["at"]), F.lit("["), s["kind"], F.lit("]")))
            .alias("out"),
        ),
    )
    rest = F.concat(walked["out"], F.substring(text, walked["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """All documents and columns, with personal data in ``text`` redacted."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    found = find_personal_data(rows, ["document"])
    text = redacted(F.col("document.text"), F.col("spans"))
    return found.select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
