r"""Personal data in texts: validated patterns, plus loose candidates chosen by boosted trees.

Everything here runs on DataFrame functions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import Scratch

KINDS = ("email", "ip", "card", "phone")

#: One pattern per kind, matched leftmost and without overlap. The lookbehinds and
#: possessive quantifiers keep the search linear in texts with very long words or
#: numbers and leave the matches as they are; a match may also start where the last
#: one ended (\G).
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: High-recall patterns of what a kind may look like when it isn't written by the rules.
LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}){1,4}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:[.:_-][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{2,7}(?![0-9])",
    "phone": r"(?:\([0-9]{3}\)|(?<![0-9])[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}

#: What the boosted trees see of a candidate: its format, and the words around it as hashed flags.
FEATURES = ("kind_no", "length", "digits", "letters", "marks", "longest_run", "glued", "words_around")
WORD_FLAGS = 64
BLOCK = 128  # spans that are placed or replaced one by one before their results are joined
_SPAN = "struct<kind:string,start:int,stop:int,hit:string,before:string,after:string>"


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _sound(kind: str, hit: Column, after: Column) -> Column:
    """Whether a loosely written candidate can be data of its kind at all."""
    if kind == "email":  # not a count and a price, as in 3 @ 4.50
        return hit.rlike("[A-Za-z]{2,}$")
    if kind == "ip":  # colons divide times and ratios
        return _valid("ip", F.regexp_replace(hit, "[_-]", "."))
    if kind == "card":  # a lone digit after groups of digits belongs to a longer number; other numbers may follow a card
        return _valid("card", hit) & ~(hit.rlike("[^0-9]") & after.rlike(r"^[\x20-][0-9](?:[^0-9]|$)"))
    return hit.rlike(r"^\(?[2-9]")  # no area code starts with 0 or 1


def _loose_form(kind: str, hit: Column) -> Column:
    """A validated span as people write it who don't keep to the rules."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "email":
        return F.concat(F.substring_index(hit, "@", 1), F.lit(" (at) "), F.regexp_replace(F.substring_index(hit, "@", -1), r"\.", " (dot) "))
    if kind == "ip":
        return F.regexp_replace(hit, r"\.", "-")
    if kind == "card":
        return F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1.")
    return F.regexp_replace(digits, "^.*([0-9]{3})([0-9]{3})([0-9]{4})$", "$1 $2-$3")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once for an expression that names it several times or within a loop."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most BLOCK items; work that copies what it has so far stays within one."""
    starts = lambda x: F.when(F.size(x) > 0, F.sequence(F.lit(1), F.size(x), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    return _let(items, lambda x: F.transform(starts(x), lambda i: F.slice(x, i, BLOCK)))


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Array of all matches, in code points, end exclusive, with the text before and after each up to the next match."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def pieces(gaps: Column) -> Column:  # what lies before each match and after the last
        last = F.size(gaps) - 1
        led = F.zip_with(hits, F.slice(gaps, 1, last), lambda hit, gap: F.struct(hit.alias("hit"), F.length(gap).alias("gap"), F.length(hit).alias("length"), F.substring(gap, -20, 20).alias("before")))
        return F.zip_with(led, F.slice(gaps, 2, last), lambda piece, gap: piece.withField("after", F.substring(gap, 1, 3)))

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        stop = start + piece["length"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), piece["hit"].alias("hit"), piece["before"].alias("before"), piece["after"].alias("after"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.array().cast(f"array<{_SPAN}>")
    split = _let(F.split(text, pattern, -1), pieces)
    blocks = F.transform(_blocks(split), lambda b: F.aggregate(b, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), place))

    def shift(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: s.withField("start", s["start"] + done["at"]).withField("stop", s["stop"] + done["at"]))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("blocks"))
    return F.flatten(F.aggregate(blocks, first, shift, lambda done: done["blocks"]))


def _found(text: Column, patterns: dict[str, str], phone_sign: str) -> Column:
    """All spans of all kinds; a text without the sign that every match of a kind holds isn't searched for it."""
    nothing = F.array().cast(f"array<{_SPAN}>")
    sign = {"email": F.lower(text).rlike(r"@|[(\[]at[)\]]"), "phone": text.rlike(phone_sign)}
    number = text.rlike(r"[0-9].?[0-9]|[0-9]\.[0-9]")
    return F.concat(*[F.when(sign.get(k, number), _spans(text, k, p)).otherwise(nothing) for k, p in patterns.items()])


def candidate_spans(docs: DataFrame) -> DataFrame:
    """doc_id, base (validated spans) and loose (candidates), each with the text around it.

    Only documents with any span are returned.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.filter(_found(F.col("text"), PATTERNS, r"\+[0-9]"), lambda s: F.coalesce(*[F.when(s["kind"] == k, _valid(k, s["hit"])) for k in KINDS]))
    some = docs.select("doc_id", text.alias("text")).where(F.col("text").rlike(r"[0-9@]|(?i)[(\[]at[)\]]"))
    spans = some.select("doc_id", base.alias("base"), _found(F.col("text"), LOOSE, "[0-9]{4}").alias("loose"))
    return spans.where((F.size("base") > 0) | (F.size("loose") > 0))


def _features(rows: DataFrame) -> DataFrame:
    """Adds format and context features to rows with a candidate s."""
    hit, digits = F.col("s.hit"), F.regexp_replace("s.hit", "[^0-9]", "")
    word = lambda side, pattern: F.lower(F.regexp_extract(f"s.{side}", pattern, 1))
    around = F.array(F.concat(F.lit("<"), word("before", r"(\p{L}+)[^\p{L}]*$")), F.concat(F.lit(">"), word("after", r"^([^\p{L}\s]+|\s*\p{L}+)")))
    named = rows.select(
        "*", "s.kind", "s.start", "s.stop",
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("s.kind")).cast("double").alias("kind_no"),
        F.length(hit).cast("double").alias("length"),
        F.length(digits).cast("double").alias("digits"),
        F.length(F.regexp_replace(hit, "[^A-Za-z]", "")).cast("double").alias("letters"),
        F.length(F.regexp_replace(hit, "[A-Za-z0-9]", "")).cast("double").alias("marks"),
        F.array_max(F.transform(F.split(hit, "[^0-9]+"), lambda x: F.length(x))).cast("double").alias("longest_run"),
        (F.col("s.before").rlike(r"[A-Za-z0-9]$") | F.col("s.after").rlike("^[A-Za-z0-9]")).cast("double").alias("glued"),
        around.alias("_words"),
    ).drop("s")
    return HashingTF(inputCol="_words", outputCol="words_around", numFeatures=WORD_FLAGS, binary=True).transform(named).drop("_words")


def _free_candidates(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of the loose candidates that touch no validated span: those that can be data of their kind, and the others."""
    each = lambda spans, known: F.transform(spans, lambda s: F.struct(s.alias("s"), F.lit(known).alias("known")))
    rows = candidates.select("doc_id", F.inline(F.concat(each("base", True), each("loose", False))))
    # a span can only touch the validated one that reaches furthest before it, or the next one
    so_far = Window.partitionBy("doc_id").orderBy("s.start").rangeBetween(Window.unboundedPreceding, 0)
    to_come = Window.partitionBy("doc_id").orderBy(F.desc("s.start")).rangeBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(F.col("known"), F.col("s.stop"))).over(so_far)
    following = F.min(F.when(F.col("known"), F.col("s.start"))).over(to_come)
    rows = rows.withColumns({"_reach": reach, "_next": following})
    taken = F.coalesce(F.col("_reach") > F.col("s.start"), F.lit(False)) | F.coalesce(F.col("_next") < F.col("s.stop"), F.lit(False))
    possible = F.coalesce(*[F.when(F.col("s.kind") == k, _sound(k, F.col("s.hit"), F.col("s.after"))) for k in KINDS], F.lit(False))
    free = rows.where(~F.col("known") & ~taken).select("doc_id", "s")
    return _features(free.where(possible)), _features(free.where(~possible))


def _examples(candidates: DataFrame, impossible: DataFrame) -> DataFrame:
    """Features with a label, from evidence that the features don't show.

    Validated spans have label 1, as they stand and in a loose form. Candidates
    that can't be data of their kind, for example because their check digit is
    wrong, have label 0. So the trees learn what personal data looks like and
    which words stand around it, and which around other numbers.
    """
    rows = candidates.select("doc_id", F.explode("base").alias("s"))
    forms = F.coalesce(*[F.when(F.col("s.kind") == k, F.array(F.col("s.hit"), _loose_form(k, F.col("s.hit")))) for k in KINDS])
    made = rows.select("doc_id", "s", F.explode(forms).alias("form")).select("doc_id", F.col("s").withField("hit", F.col("form")).alias("s"))
    return _features(made).withColumn("label", F.lit(1.0)).unionByName(impossible.withColumn("label", F.lit(0.0)))


def train_span_model(examples: DataFrame, precision: float = 0.99, rows: int = 20_000) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees that tell personal data from other spans, and the least score of each kind.

    Trains on at most `rows` labelled examples, a fifth of them held out to find
    each kind's lowest threshold with the wanted precision; a kind without one
    is left out. None when one class has no example.
    """
    order = F.xxhash64("doc_id", "start", "kind")
    sample = examples.orderBy(order, "doc_id", "start", "kind", "label", "marks").limit(rows).withColumn("held_out", F.pmod(order, F.lit(5)) == 0)
    sample = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample).select("kind", "features", "label", "held_out").cache()
    try:
        seen = {r.label for r in sample.where("not held_out").select("label").distinct().collect()}
        if len(seen) < 2:
            return None
        model = GBTClassifier(maxIter=20, maxDepth=3, seed=1).fit(sample.where("not held_out"))
        score = F.round(vector_to_array("probability")[1], 2).alias("score")
        steps = model.transform(sample.where("held_out")).groupBy("kind", score).agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    finally:
        sample.unpersist()
    thresholds: dict[str, float] = {}
    for kind in KINDS:
        right = n = 0
        for step in (s for s in steps if s.kind == kind and s.score >= 0.5):  # at most 51 rows
            right, n = right + step.right, n + step.n
            if right >= precision * n:
                thresholds[kind] = step.score
    return (model, thresholds) if thresholds else None


def find_personal_data(docs: DataFrame, precision: float = 0.99) -> DataFrame:
    """All spans of personal data, one row per document.

    docs: doc_id (unique), text. Returns doc_id, base and added: arrays of
    (kind, start, stop), ordered by start and then kind. base holds e-mail
    addresses, IP addresses with parts up to 255, card numbers that pass the
    Luhn check and international phone numbers of 10 to 15 digits. added holds
    looser candidates that touch no base span, can be data of their kind and
    are rated above the kind's calibrated threshold by the boosted trees.

    Null and empty texts have no spans. Whole texts are searched. An empty
    table gives no rows. Rows that repeat a doc_id share the spans of all its
    rows, so texts should be told apart by their ids.
    """
    scratch = Scratch(docs.sparkSession)
    candidates = scratch.save(candidate_spans(docs), "candidates")
    free, impossible = _free_candidates(candidates)
    learned = train_span_model(_examples(candidates, impossible), precision)
    kinds = F.array(*map(F.lit, KINDS))
    kind_no = lambda s: F.array_position(kinds, s["kind"])
    ordered = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kind_no(s).alias("no"), s["stop"].alias("stop"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")),
    )
    span = "array<struct<kind:string,start:int,stop:int>>"
    spans = candidates.select("doc_id", ordered(F.col("base")).alias("base"))
    if learned:
        model, thresholds = learned
        rated = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(free))
        least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(t)) for k, t in thresholds.items()], F.lit(2.0))
        chosen = rated.where(F.round(vector_to_array("probability")[1], 2) >= least)
        added = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "stop")).alias("added"))
        spans = spans.join(added.select("doc_id", ordered(F.col("added")).alias("added")), "doc_id", "left")
    else:
        spans = spans.withColumn("added", F.lit(None).cast(span))
    nothing = F.array().cast(span)
    return docs.select("doc_id").join(spans, "doc_id", "left").select("doc_id", *[F.coalesce(c, nothing).alias(c) for c in ("base", "added")])


def span_report(found: DataFrame) -> DataFrame:
    """Counts of validated spans by kind, their digest, and all spans as kind:start:end text."""
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    key = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("no"), s["stop"].alias("stop"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("base", "added"), key))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind))
    return found.select(
        "doc_id",
        *[count(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(told(F.col("base")), 256).alias("base_sha256"),
        told(every).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def redact(docs: DataFrame, precision: float = 0.99) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, as in [email].

    Overlapping spans are replaced together, under the kind of the first. All
    columns stay; n_chars, where there is one, follows the new text.
    """
    found = find_personal_data(docs, precision).select(F.col("doc_id").alias("_found_in"), F.concat("base", "added").alias("_spans"))
    joined = docs.join(found.where(F.size("_spans") > 0), F.col("doc_id") == F.col("_found_in"), "left")
    order = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def replace(done: Column, s: Column) -> Column:
        before = F.array_join(F.slice("_chars", done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))), "")
        new = F.when(s["start"] >= done["at"], F.array(before, F.concat(F.lit("["), s["kind"], F.lit("]")))).otherwise(nothing)
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.concat(done["parts"], new).alias("parts"))

    def replace_block(done: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(done["at"].alias("at"), nothing.alias("parts")), replace)
        return F.struct(inner["at"].alias("at"), F.concat(done["parts"], F.array(F.array_join(inner["parts"], ""))).alias("parts"))

    nothing = F.array().cast("array<string>")
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.array_join(F.slice("_chars", done["at"] + 1, F.size("_chars")), ""))
    joined = joined.withColumn("_chars", F.when(F.col("_spans").isNotNull(), F.split("text", "")))  # one item per code point
    clean = F.aggregate(_blocks(order), F.struct(F.lit(0).alias("at"), nothing.alias("parts")), replace_block, rest)
    result = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(length))
    return result.select(*docs.columns)
