"""Find personal data: e-mail and IP addresses, card and phone numbers.

Fixed rules find the clear cases. Wider patterns then propose further spans,
which may overlap, and gradient-boosted trees judge them by their format and
the characters around them. The trees learn from the fixed rules' own findings:
a proposal on a valid match is an example, one on anything else is none. Marks
that the fixed rules insist on, such as the plus sign of a phone number, are not
shown to them, so they also recognise data that lacks these marks.

Only DataFrame functions and Spark ML run.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.scratch import Scratch, stored
from curbside.llm.spans import blanked, count_of, in_order, listed, no_spans, spans

KINDS = ("email", "ip", "card", "phone")
# Proposals that the trees are fitted on, less a quarter held out. All others set the thresholds.
FITTED_PROPOSALS = 20_000
# Share of true cases that a threshold must reach among the held-out proposals above it, and how many there must be.
PRECISION = 0.98
LEAST_HELD_OUT = 20
SCORE_BINS = 10_000

_EMAIL_NAME = "A-Za-z0-9._%+-"
_EMAIL = f"(?:\\G|(?<![{_EMAIL_NAME}]))[{_EMAIL_NAME}]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
_IP = "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}"
_CARD = "[0-9](?:[\\x20-]?[0-9])++"
_LONG_CARD = "[0-9](?:[\\x20-]?[0-9]){13,}+"
_PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"

_AROUND = 16
_NUMBER = "(?<![0-9])\\(?[0-9](?:[\\x20().-]{0,2}[0-9]){6,}+"
_ADDRESS = "(?<![^\\s<>(),;])[^\\s@<>(),;]++(?:@|\\x20?[(\\[]at[)\\]]\\x20?)[^\\s@<>(),;]++"
_FEATURES = ["length", "digits", "groups", "first_group", "last_group", "dots", "dashes", "blanks", "brackets", "letters",
             "checksum", "joined_before", "joined_after", "digits_around", "named"]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right doubled, the sum a multiple of ten."""
    reverse = F.split(F.reverse(digits), "")
    values = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def known_personal_data(text: Column) -> Column:
    """Spans of the fixed rules, in order; matches that fail their kind's test are left out."""
    def valid_ip(s: Column) -> Column:
        plain = F.transform(F.split(s["found"], "\\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(plain, lambda p: F.when(F.length(p) > 3, False).otherwise(F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))

    def valid_card(s: Column) -> Column:
        digits = _digits(s["found"])
        return F.length(digits).between(14, 19) & passes_luhn(digits)

    cards = F.when(text.rlike(_LONG_CARD), F.filter(spans(text, _CARD, "card", 2), valid_card)).otherwise(no_spans())
    emails = F.when(text.contains("@"), spans(text, _EMAIL, "email", 0)).otherwise(no_spans())
    phones = F.filter(spans(text, _PHONE, "phone", 3), lambda s: F.length(_digits(s["found"])).between(10, 15))
    return in_order(F.concat(emails, F.filter(spans(text, _IP, "ip", 1), valid_ip), cards, phones))


def proposals(text: Column) -> Column:
    """Spans that might be personal data, each under every kind that its form allows."""
    numbers = spans(text, _NUMBER, "", 0)

    def under(kind: str, allowed) -> Column:
        return F.transform(F.filter(numbers, allowed), lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["found"].alias("found")))

    count = lambda s: F.length(_digits(s["found"]))
    return F.concat(
        F.when(text.rlike("@|[(\\[]at[)\\]]"), spans(text, _ADDRESS, "email", 0)).otherwise(no_spans()),
        under("ip", lambda s: s["found"].rlike("^[0-9]+([.\\x20-]{1,2}[0-9]+){3}$")),
        under("card", lambda s: count(s).between(14, 19)), under("phone", lambda s: count(s).between(7, 15)))


def _described(found: DataFrame) -> DataFrame:
    """Features of proposals: the format of ``found`` and the text ``before`` and ``after`` it."""
    hit, before, after = F.col("found"), F.col("before"), F.col("after")
    groups = F.filter(F.split(hit, "[^0-9]+"), lambda g: g != "")
    count = lambda pattern: F.length(hit) - F.length(F.regexp_replace(hit, pattern, ""))
    features = {
        "length": F.length(hit), "digits": F.length(_digits(hit)), "groups": F.size(groups),
        "first_group": F.length(F.get(groups, F.lit(0))), "last_group": F.length(F.element_at(F.concat(F.array(F.lit("")), groups), -1)),
        "dots": count("\\."), "dashes": count("-"), "blanks": count("\\x20"), "brackets": count("[()]"), "letters": count("[A-Za-z]"),
        "checksum": F.when(_digits(hit) != "", passes_luhn(_digits(hit))),
        "joined_before": before.rlike("[A-Za-z0-9]$"), "joined_after": after.rlike("^[A-Za-z0-9]"),
        "digits_around": F.length(_digits(F.concat(before, after))),
        "named": before.rlike("(?i)(phone|tel|call|fax|mobile|mail|card|visa|address|contact)[^A-Za-z]*$"),
    }
    kinds = {f"is_{k}": F.col("kind") == k for k in KINDS}
    return found.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in (features | kinds).items()})


def _vectors(found: DataFrame) -> DataFrame:
    columns = [*_FEATURES, *(f"is_{k}" for k in KINDS)]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(_described(found))


def fit_judge(examples: DataFrame) -> tuple[GBTClassificationModel, dict[str, int]] | None:
    """Trees, and for each kind the score bin from which held-out proposals are true in ``PRECISION`` of cases.

    ``examples`` has proposals with a boolean ``valid``. The trees see at most
    ``FITTED_PROPOSALS`` of them, chosen by a hash of their text. All that they
    have not learned from are scored and counted for the thresholds, so a kind
    that is rare among the chosen ones has one too. None
    without examples of both sorts; kinds without a safe threshold are left out.
    """
    with Scratch(examples.sparkSession) as scratch:
        examples = examples.withColumns({"place": F.xxhash64("found", "before", "after"),
                                         "held_out": F.pmod(F.xxhash64("found"), F.lit(4)) == 0})
        chosen = scratch.keep(examples.orderBy("place", "kind").limit(FITTED_PROPOSALS), partitions=1)
        label = F.col("valid").cast("double")
        learn = _vectors(chosen.where(~F.col("held_out"))).select("features", label.alias("label")).cache()
        sorts = learn.select("label").distinct().count()
        model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(learn) if sorts == 2 else None
        learn.unpersist()
        if model is None:
            return None
        last = chosen.agg(F.max("place")).first()[0]
        unseen = _scored(model, _vectors(examples.where(F.col("held_out") | (F.col("place") > last))))
        binned = unseen.groupBy("kind", "score_bin").agg(F.sum(label).alias("right"), F.count(F.lit(1)).alias("n"))
        falling = Window.partitionBy("kind").orderBy(F.desc("score_bin"))
        safe = (binned.withColumns({"right": F.sum("right").over(falling), "above": F.sum("n").over(falling)})
                .where((F.col("right") >= PRECISION * F.col("above")) & (F.col("above") >= LEAST_HELD_OUT))
                .groupBy("kind").agg(F.min("score_bin").alias("threshold")))
        return model, {r["kind"]: r["threshold"] for r in safe.collect()}


def _scored(model: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    return model.transform(vectors).withColumn("score_bin", F.floor(vector_to_array("probability")[1] * SCORE_BINS))


def _compared(proposed: DataFrame, known: DataFrame) -> DataFrame:
    """Proposals with ``valid`` and ``taken``: whether known spans of the same kind, and of any kind, share a character with them."""
    both = (proposed.withColumn("fixed", F.lit(False))
            .unionByName(known.withColumn("fixed", F.lit(True)), allowMissingColumns=True))

    def met(*keys: str) -> Column:
        order = Window.partitionBy(*keys).orderBy("start")
        reach = F.max(F.when(F.col("fixed"), F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, 0))
        following = F.min(F.when(F.col("fixed"), F.col("start"))).over(order.rangeBetween(0, Window.unboundedFollowing))
        return F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))

    return both.withColumns({"valid": met("row", "kind"), "taken": met("row")}).where(~F.col("fixed")).drop("fixed")


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, known, found) for each row of ``docs``: spans of the fixed rules, and all spans.

    Proposals on fixed findings teach the trees and are not added again. Of the
    others, those at or over their kind's threshold are added. Null and
    empty texts have no spans. Repeated rows come back each with the same spans,
    and an empty table gives no rows.
    """
    text = F.col("text")
    with Scratch(docs.sparkSession) as scratch:
        known = docs.select(F.col("doc_id").cast("long"), "text").withColumn("known", F.coalesce(known_personal_data(text), no_spans()))
        place = lambda s: F.struct(
            s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"), s["kind"].alias("kind"), s["found"].alias("found"),
            F.substring(text, F.greatest(s["start"] - _AROUND, F.lit(0)) + 1, F.least(s["start"], F.lit(_AROUND))).alias("before"),
            F.substring(text, s["end"] + 1, F.lit(_AROUND)).alias("after"))
        rows = scratch.keep(known.select("doc_id", "known", F.transform(F.coalesce(proposals(text), no_spans()), place).alias("proposed"))
                            .withColumn("row", F.monotonically_increasing_id()))
        proposed = rows.select("row", F.explode("proposed").alias("p")).select("row", "p.*")
        examples = scratch.keep(_compared(proposed, rows.select("row", F.explode("known").alias("k")).select("row", "k.*")))
        judge = fit_judge(examples)
        if judge is None or not judge[1]:
            return stored(rows.select("doc_id", "known", F.col("known").alias("found")), "personal_data")
        model, thresholds = judge
        enough = F.lit(False)
        for kind, threshold in thresholds.items():
            enough = enough | ((F.col("kind") == kind) & (F.col("score_bin") >= threshold))
        added = (_scored(model, _vectors(examples.where(~F.col("taken")))).where(enough)
                 .groupBy("row").agg(F.collect_list(F.struct("start", "kind_no", "end", "kind", "found")).alias("added")))
        return stored(rows.join(added, "row", "left").select(
            "doc_id", "known", in_order(F.concat("known", F.coalesce("added", no_spans()))).alias("found")), "personal_data")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how much of each kind the fixed rules found, a digest of the places, and the places of all spans."""
    known = F.col("known")
    return personal_data(docs).select(
        "doc_id", *(count_of(known, k).alias(f"n_{k}") for k in KINDS), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def redacted(text: Column, found: Column) -> Column:
    """``text`` with personal data replaced by its kind in brackets."""
    return blanked(text, found)
