"""Personal data in whole texts, with DataFrame functions and Spark's own gradient-boosted trees only.

Fixed rules find well-formed e-mail addresses, IP addresses, card numbers and telephone numbers. Beyond these, generators
of high recall propose overlapping spans: anything like an address, also with the @ spelled out, and any long run of digits
and separators. Boosted trees judge each proposal by its format and the words around it.

The trees learn what the rules cannot see from what they do see. Addresses and telephone numbers that a rule confirms are
shown to them without the marks that the rule needs: the @ spelled out, the country code gone. Against these stand
proposals known to be something else, such as dates, order numbers and IP addresses. A threshold calibrated on examples kept from training
selects what is added among the proposals of which neither is known.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Each finds just what its plain form does; anchors and possessive repeats keep long runs from being tried over and over.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "likely_email": r"(?<!\S)[^\s@]++@(?:[^\s@\w]*+\w++)++|(?<![^\s(<\"':,;])[\w.+-]{2,}+ ?[\[(] ?(?:at|AT) ?[\])] ?\w++(?:[.-]\w++| ?[\[(] ?(?:dot|DOT) ?[\])] ?\w++)*+",
    "likely_phone": r"(?<![0-9A-Za-z+-])(?<![0-9]\.)(?:\+?[0-9]{1,3}[ -]?\(|[+(])?+[0-9](?:(?:\) ?-?|[ .\-/]{0,2})[0-9]){6,}+",
}
CONTEXT = 24
WORDS_BEFORE = r"(?i)\b(?:phone|tel|telephone|mobile|cell|fax|call|ring|text|contact|e-?mail|mail|write|address)\b"
# What proposals are that are no personal data, by the words before them and by their form.
OTHERS_BEFORE = r"(?i)\b(?:order|invoice|ref|reference|no|nr|number|id|isbn|issn|doi|version|page|case|ticket|item|sku|code|tracking|serial|batch|lot)\b[\s.:#]*$"
OTHER_FORMS = r"^(?:[12][0-9]{3}([-/.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2[12][0-9]{3})(?![0-9])|^[12][0-9]{3} ?[-/] ?[12][0-9]{3}$|^[^@]*@[^.]*$"
PRECISION = 0.95
FEATURES = ("chars", "digits", "letters", "separators", "groups", "first_group", "last_group", "dots", "luhn", "octets", "word_before", "word_after", "named_before")


def _possible(text: Column, kind: str) -> Column:
    """A quick look at whether a text can hold a kind at all; most hold none, and are spared the patterns."""
    if kind == "phone":
        return text.contains("+")
    if kind == "email":
        return text.contains("@")
    if kind == "likely_email":
        return text.contains("@") | F.regexp_like(text, F.lit(r"[\[(] ?(?:at|AT) ?[\])]"))
    return F.regexp_like(text, F.lit(r"[0-9][ ().\-/]{0,3}+[0-9][ ().\-/]{0,3}+[0-9][ ().\-/]{0,3}+[0-9]"))


def located(text: Column, kind: str) -> Column:
    """All matches of a kind from the left as an array of (start, end, match), in code points with the end exclusive."""
    pattern = {**PATTERNS, **PROPOSALS}[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    none = "array<struct<start:int,end:int,match:string>>"

    def add(found: Column, next_one: Column) -> Column:
        start = found["at"] + next_one["gap"]
        end = start + F.coalesce(F.length(next_one["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), next_one["match"].alias("match"))
        more = F.when(next_one["match"].isNull(), found["spans"]).otherwise(F.concat(found["spans"], F.array(span)))
        return F.struct(end.alias("at"), more.cast(none).alias("spans"))

    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("spans"))
    spans = F.aggregate(pairs, first, add, lambda found: found["spans"])
    return F.when(_possible(text, kind), spans).otherwise(F.array().cast(none))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets(match: Column) -> Column:
    """Whether a match is four numbers of at most 255."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.regexp_like(match, F.lit(rf"^{part}(?:\.{part}){{3}}$"))


def _valid(kind: str, match: Column) -> Column:
    count = F.length(_digits(match))
    if kind == "ip":
        return _octets(match)
    if kind == "card":
        return count.between(12, 19) & F.call_function("luhn_check", _digits(match))
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def _plain(text: Column) -> Column:
    """The spans of the fixed rules as (start, order, end, kind), by start and then in the order of KINDS."""
    each = [
        F.transform(
            F.filter(located(text, kind), lambda s: _valid(kind, s["match"])),
            lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")),
        )
        for i, kind in enumerate(KINDS)
    ]
    return F.array_sort(F.concat(*each))


def _proposed(text: Column) -> Column:
    """The generators' spans with the text around them."""
    each = [
        F.transform(
            located(text, kind),
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(i).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["match"].alias("match"),
                F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
                F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after"),
            ),
        )
        for i, kind in enumerate(PROPOSALS, len(KINDS))
    ]
    return F.concat(*each)


def _with_labels(proposals: DataFrame) -> DataFrame:
    """The proposals with label 1 where they are just what a rule finds, 0 where they are something else, and null where
    that is open; and whether they touch a rule's span (known)."""
    touching = F.filter("plain", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    same = F.exists("touching", lambda s: (s["start"] == F.col("start")) & (s["end"] == F.col("end")) & s["kind"].isin("email", "phone"))
    numbers = F.exists("touching", lambda s: s["kind"].isin("ip", "card"))
    named = F.regexp_like("before", F.lit(OTHERS_BEFORE)) & ~F.regexp_like("before", F.lit(WORDS_BEFORE))
    other = named | F.regexp_like("match", F.lit(OTHER_FORMS)) | F.regexp_like("after", F.lit("^[0-9A-Za-z%]"))
    known = F.size("touching") > 0
    label = F.when(same, 1.0).when(numbers | (~known & other), 0.0)
    return proposals.withColumn("touching", touching).withColumn("label", label).withColumn("known", known).drop("plain", "touching")


def _examples(proposals: DataFrame) -> DataFrame:
    """The labelled proposals, those that a rule confirms without the marks it knows them by."""
    local = F.regexp_replace("match", r"^\+[0-9]{1,3}[ .-]?", "")
    spelled = F.replace(F.col("match"), F.lit("@"), F.lit(" [at] "))
    disguised = F.when(F.col("match").contains("@"), F.array(spelled, F.replace(spelled, F.lit("."), F.lit(" [dot] "))))
    spaced = F.trim(F.regexp_replace(local, "[^0-9]+", " "))
    disguised = disguised.otherwise(F.array(local, spaced, F.concat(F.lit("0"), spaced)))
    shown = F.when(F.col("label") == 1, disguised).otherwise(F.array("match"))
    return proposals.filter("label IS NOT NULL").withColumn("match", F.explode(shown))


def _with_features(proposals: DataFrame) -> DataFrame:
    match, digits = F.col("match"), _digits(F.col("match"))
    groups = F.filter(F.split(match, "[^0-9A-Za-z]+"), lambda group: group != "")
    values = {
        "chars": F.length(match),
        "digits": F.length(digits),
        "letters": F.length(F.regexp_replace(match, "[^A-Za-z]", "")),
        "separators": F.length(F.regexp_replace(match, "[0-9A-Za-z]", "")),
        "groups": F.size(groups),
        "first_group": F.length(F.try_element_at(groups, F.lit(1))),
        "last_group": F.length(F.try_element_at(groups, F.lit(-1))),
        "dots": F.length(F.regexp_replace(match, r"[^.]", "")),
        "luhn": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "octets": _octets(match),
        "word_before": F.regexp_like("before", F.lit(r"\w\s*$")),
        "word_after": F.regexp_like("after", F.lit(r"^\s*\w")),
        "named_before": F.regexp_like("before", F.lit(WORDS_BEFORE)),
    }
    return proposals.select("*", *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(n) for n, v in values.items()])


def _counted(examples: DataFrame) -> DataFrame:
    """All examples as their distinct FEATURES, label and `held` (kept from training), with how many have them as `weight`.

    There are far fewer of these than examples. They are sorted, so that the same documents always give the same trees.
    """
    held = (F.pmod(F.xxhash64("match"), F.lit(4)) == 0).alias("held")
    alike = _with_features(examples).groupBy(*FEATURES, "label", held).agg(F.count("*").cast("double").alias("weight"))
    return alike.orderBy(*FEATURES, "label", "held")


def _accepted(proposals: DataFrame) -> DataFrame:
    """The proposals that the trees take for personal data although no rule knows them."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = materialize(vectors.transform(_counted(_examples(proposals))).select("features", "label", "held", "weight"))
    if examples.filter("NOT held").select("label").distinct().count() < 2:
        return proposals.limit(0)
    model = GBTClassifier(maxIter=12, maxDepth=3, seed=5, weightCol="weight").fit(examples.filter("NOT held"))
    sure = vector_to_array("probability")[1]
    bins = model.transform(examples.filter("held")).groupBy(F.floor(sure * 50).alias("bin"))
    bins = bins.agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")).collect()
    least, n, right = 1.01, 0, 0.0
    for row in sorted(bins, key=lambda row: -row.bin):
        n, right = n + row.n, right + row.right
        if right < PRECISION * n:
            break
        least = row.bin / 50
    open_ones = vectors.transform(_with_features(proposals.filter("label IS NULL AND NOT known")))
    return model.transform(open_ones).filter(sure >= F.greatest(F.lit(least), F.lit(0.5)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    spans lists kind:start:end by start, in code points with the end exclusive: those of the fixed rules, and the further
    ones that the trees select, as kinds ``likely_<kind>``. Counts and digest are of the rules' spans alone. Null and
    empty texts have none. The trees learn from all examples in the documents, and add nothing where these hold none of
    either sort.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), _plain(text).alias("plain"), _proposed(text).alias("proposed"))
    scanned = materialize(scanned)
    proposals = scanned.select("doc_id", "row", "plain", F.explode("proposed").alias("p")).select("doc_id", "row", "plain", "p.*")
    added = _accepted(_with_labels(proposals))
    added = added.groupBy(F.col("row").alias("added_row")).agg(F.collect_list(F.struct("start", "order", "end", "kind")).alias("added"))
    joined = scanned.select("doc_id", "row", "plain").join(added, F.col("row") == F.col("added_row"), "left")
    every = F.when(F.col("added").isNull(), F.col("plain")).otherwise(F.array_sort(F.concat("plain", "added")))
    counts = [F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return joined.select("doc_id", *counts, F.sha2(_listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"), _listed(every).alias("spans"))
