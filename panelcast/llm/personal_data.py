"""Personal data in whole texts: exact patterns, and further spans that boosted trees choose.

The patterns find well-formed e-mail addresses, IPv4 addresses, card numbers
and phone numbers.  Loose generators propose more spans, which may overlap
those.  Each candidate has a few yes-or-no features of its format and context,
so all candidates of a corpus fall into a bounded number of feature codes.
Boosted trees learn from the counts by code to tell what the patterns confirm
from what is known to be something else, and codes above a calibrated
threshold are redacted too: a phone number without its country code, or an address with "(at)".
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.expressions import let, matches
from panelcast.llm.staging import written

KINDS = ("email", "ip", "card", "phone")
LEAST_PRECISION = 0.95
CONTEXT = 24

# Patterns of the exact spans.  A match starts at a border or where the last one ended, which the greedy
# patterns do anyway; saying so keeps long runs of letters or digits from being tried at every character.
_LOCAL = "A-Za-z0-9._%+-"
_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Generators of high recall, by the kind that they propose.
_GENERATORS = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
    "phone": r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
}
_SPAN = "array<struct<start:bigint,end:bigint,kind:int>>"
_FEATURES = {
    "is_phone": None,
    "grouped": r"[ .)-][0-9]{3}[ .-][0-9]{4}$",
    "bracketed": r"^(?:[0-9]{1,3} )?\([0-9]{3}\)",
    "ten_or_eleven_digits": None,
    "two_or_more_gaps": r"^[^ .-]++[ .-]++[^ .-]++[ .-]",
    "dotted_host": r"(?:@|[)\]]) ?[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z]{2}$",
    "named_before": r"(?i)(?:call|tel|phone|fax|mobile|mail|contact|reach|write)[^\n]*$",
    "joined_before": r"[\w=/$#-]$",
    "joined_after": r"^[\w=/%]",
}
# Features that show a phone number without its "+".
_SHAPES = ("grouped", "bracketed", "two_or_more_gaps", "named_before")

# Digits that are no phone number: dates, book numbers, round amounts, and versions or addresses of four parts.
_ORDINARY_DIGITS = "|".join(
    (
        r"^\(?(?:19|20)[0-9]{2}([-./ ])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])",
        r"^[0-9]{1,2}([-./ ])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?![0-9])",
        r"^97[89](?:[ -]?[0-9]){10}$",
        r"^[0-9]{1,3}(?:[ .][0-9]{3})*[ .]000$",
        r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$",
    )
)

# Made-up examples of usual forms, and whether they are personal data.
KNOWN_FORMS = (
    ("or (202) 555-0143 today", True),
    ("or 202-555-0143 today", True),
    ("or 202.555.0143 today", True),
    ("or 1 202 555 0143 today", True),
    ("phone 030 5550143", True),
    ("call 2025550143", True),
    ("tel. 01 55 50 01 43", True),
    ("fax 555-0143", True),
    ("ann (at) example.com", True),
    ("write to ann [at] example.com", True),
    ("order 2025550143 of", False),
    ("order 202555014 of", False),
    ("order 20255 50143 of", False),
    ("order 2025550143202555 of", False),
    ("on 2024-01-15 10:30", False),
    ("book 978-3-16-148410-0", False),
    ("the years 2001 2002 2003", False),
    ("part no=202-555-0143", False),
    ("ann @ home", False),
    ("look (at) once", False),
)


def _none() -> Column:
    return F.array().cast(_SPAN)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check of card numbers."""

    def value(digit: Column, i: Column) -> Column:
        doubled = 2 * digit.cast("int")
        return F.when(i % 2 == 0, digit.cast("int")).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    values = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _confirmed_matches(text: Column, kind: str) -> Column:
    return F.filter(matches(text, _PATTERNS[kind]), lambda m: _confirmed(kind, m["found"]))


def _as_spans(found: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind))
    return F.transform(found, lambda m: F.struct(m["start"], m["end"], number.alias("kind")))


def exact_spans(text: Column) -> Column:
    """Confirmed spans (start, end, number of the kind) of all kinds, by start and then kind."""
    possible = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = (
        F.when(possible.get(kind, text.rlike("[0-9]")), _as_spans(_confirmed_matches(text, kind), kind)).otherwise(_none())
        for kind in KINDS
    )
    return F.array_sort(F.concat(*found))


def _feature_code(text: Column, found: Column, kind: str) -> Column:
    """Features of a candidate, one bit each in the order of their names."""
    before = F.substring(text, F.greatest(found["start"] - CONTEXT + 1, F.lit(1)), F.least(found["start"], F.lit(CONTEXT)))
    after = F.substring(text, found["end"] + 1, F.lit(1))
    subject = {"named_before": before, "joined_before": before, "joined_after": after}
    digits = F.length(F.regexp_replace(found["found"], "[^0-9]", ""))
    computed = {"is_phone": F.lit(kind == "phone"), "ten_or_eleven_digits": digits.between(10, 11)}
    code = F.lit(0)
    for bit, (name, pattern) in enumerate(_FEATURES.items()):
        holds = computed[name] if pattern is None else subject.get(name, found["found"]).rlike(pattern)
        code = code + F.when(holds, 2**bit).otherwise(0)
    return code


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (o["end"] > span["start"]))


def _is_ordinary(found: Column, code: Column, kind: str) -> Column:
    """Whether a candidate is known to be no personal data of its kind."""

    def has(name: str) -> Column:
        return F.getbit(code, F.lit(list(_FEATURES).index(name))) == 1

    if kind == "email":
        return ~has("dotted_host")
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    return (digits > 15) | has("joined_before") | has("joined_after") | found.rlike(_ORDINARY_DIGITS)


def candidates(text: Column, exact: Column) -> Column:
    """Proposed spans with their feature code, and what is known of each.

    It is ``confirmed`` by an exact span of its kind, ``covered`` by one of any kind, or ``ordinary`` text.
    """

    def proposed(kind: str) -> Column:
        def described(m: Column, code: Column) -> Column:
            confirmed = _overlaps(m, F.filter(exact, lambda e: e["kind"] == KINDS.index(kind)))
            covered = _overlaps(m, exact)
            return F.struct(
                m["start"],
                m["end"],
                F.lit(KINDS.index(kind)).alias("kind"),
                code.alias("code"),
                confirmed.alias("confirmed"),
                covered.alias("covered"),
                (~confirmed & (covered | _is_ordinary(m["found"], code, kind))).alias("ordinary"),
            )

        return F.transform(
            matches(text, _GENERATORS[kind]), lambda m: let(_feature_code(text, m, kind), lambda code: described(m, code))
        )

    flags = "confirmed:boolean,covered:boolean,ordinary:boolean"
    none = F.array().cast(f"array<struct<start:bigint,end:bigint,kind:int,code:int,{flags}>>")
    emails = F.when(text.rlike(r"@|[(\[]at[)\]]"), proposed("email")).otherwise(none)
    phones = F.when(text.rlike("[0-9]"), proposed("phone")).otherwise(none)
    return F.concat(emails, phones)


def find_spans(docs: DataFrame) -> DataFrame:
    """Add ``exact`` and ``proposed`` spans of every whole text to the other columns of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = let(text, lambda t: let(exact_spans(t), lambda e: F.struct(e.alias("exact"), candidates(t, e).alias("proposed"))))
    return (
        docs.drop("exact", "proposed", "_found")
        .withColumn("_found", found)
        .withColumns({"exact": F.col("_found.exact"), "proposed": F.col("_found.proposed")})
        .drop("_found")
    )


def _known_forms(spark: SparkSession) -> DataFrame:
    """Feature codes of the candidates in ``KNOWN_FORMS``, with the number of each that is personal data."""
    forms = F.array(*(F.struct(F.lit(text).alias("text"), F.lit(personal).alias("personal")) for text, personal in KNOWN_FORMS))
    texts = spark.range(1).select(F.explode(forms).alias("f")).select("f.*")
    found = find_spans(texts).select("personal", F.explode("proposed").alias("c"))
    counts = found.groupBy("c.code").agg(F.count("*").alias("n"), F.count_if("personal").alias("good"))
    return counts.select("code", F.explode(F.array(F.lit(True), F.lit(False))).alias("learn"), "n", "good")


def learn_codes(found: DataFrame) -> list[int]:
    """Feature codes whose candidates are personal data by the judgement of boosted trees.

    ``found`` has a ``proposed`` column from :func:`find_spans`.  The trees
    see no "+" or "@".  They learn to tell what the patterns confirm from
    candidates that are known to be something else; all others, such as local
    phone numbers, have no label and so count for neither side.  A bare run
    of digits shows nothing once its "+" is hidden and has no label either.
    ``KNOWN_FORMS`` weigh a tenth of the labelled candidates, and decide alone
    where there are none.

    All candidates count, but only as sums by code and half, of which there
    are at most 2 ** 10.  The trees learn from one half; the other sets the
    threshold, the lowest score above which 95 % of the labelled candidates
    are personal data.
    """
    shapes = sum(2**i for i, name in enumerate(_FEATURES) if name in _SHAPES or name == "dotted_host")
    good = F.col("c.confirmed") & (F.col("c.code").bitwiseAND(F.lit(shapes)) != 0)
    counts = (
        found.select(F.explode("proposed").alias("c"))
        .groupBy("c.code", (F.xxhash64("c.start", "c.end") % 2 == 0).alias("learn"))
        .agg(
            F.count_if(good | F.col("c.ordinary")).alias("n"),
            F.count_if(good).alias("good"),
            F.count_if(~F.col("c.covered") & ~F.col("c.ordinary")).alias("open"),
        )
    )
    counts = written(counts.coalesce(1), "candidate-counts")
    totals = counts.agg(F.sum("n").alias("n"), F.sum("open").alias("open")).first()
    if not totals["open"]:
        return []
    weight = 1 + totals["n"] / (10 * len(KNOWN_FORMS))
    known = _known_forms(found.sparkSession).withColumns({c: F.col(c) * weight for c in ("n", "good")})
    bits = [F.getbit("code", F.lit(i)).cast("double").alias(name) for i, name in enumerate(_FEATURES)]
    counts = counts.drop("open").unionByName(known).groupBy("code", "learn").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    counts = written(counts.select("code", "learn", "n", "good", *bits).coalesce(1), "labelled-counts")
    rows = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(counts)
    labelled = rows.select(
        "features",
        "learn",
        F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
                          F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("good")).alias("weight")))).alias("l"),
    ).select("features", "learn", "l.label", F.col("l.weight").cast("double").alias("weight"))
    trees = GBTClassifier(maxDepth=3, maxIter=8, stepSize=0.3, seed=7, weightCol="weight")
    model = trees.fit(labelled.where("learn and weight > 0"))
    scored = model.transform(rows).select("code", "learn", "n", "good", vector_to_array("probability")[1].alias("score"))
    ranked = sorted(scored.collect(), key=lambda r: (-r["score"], r["code"]))
    threshold, n, good = None, 0, 0
    for i, row in enumerate(ranked):
        if not row["learn"]:
            n, good = n + row["n"], good + row["good"]
        last_of_score = i + 1 == len(ranked) or ranked[i + 1]["score"] < row["score"]
        if last_of_score and n and good >= LEAST_PRECISION * n:
            threshold = row["score"]
    return sorted({r["code"] for r in ranked if threshold is not None and r["score"] >= max(threshold, 0.5)})


def all_spans(codes: list[int]) -> Column:
    """Exact spans, and proposed spans with a chosen code that overlap none of them, in order."""
    chosen = F.array(*map(F.lit, codes)).cast("array<int>")
    more = F.filter("proposed", lambda p: F.array_contains(chosen, p["code"]) & ~p["covered"] & ~p["ordinary"])
    return F.array_sort(F.concat("exact", F.transform(more, lambda p: F.struct(p["start"], p["end"], p["kind"]))))


def _written_out(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    Returns doc_id; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    exact spans; ``base_sha256``, a digest of their list; and ``spans``, the
    list of all spans as ``kind:start:end``, in code points with the end
    exclusive.  A null text is empty, and every row counts.
    """
    found = written(find_spans(docs.select("doc_id", "text")).drop("text"), "personal-data")
    counts = (
        F.size(F.filter("exact", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")
        for number, kind in enumerate(KINDS)
    )
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_written_out(F.col("exact")), 256).alias("base_sha256"),
        _written_out(all_spans(learn_codes(found))).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, and bring ``n_chars`` up to date if there is one.

    Other columns stay.  Overlapping spans become one, named for the first.  A
    null text stays null.
    """
    codes = learn_codes(written(find_spans(docs.select("text")).select("proposed"), "personal-data"))
    names = F.array(*map(F.lit, KINDS))
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def step(s: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), s["at"] + 1, span["start"] - s["at"])
        named = F.concat(s["done"], gap, F.lit("["), F.upper(F.get(names, span["kind"])), F.lit("]"))
        return F.struct(
            F.greatest(s["at"], span["end"]).alias("at"),
            F.when(span["start"] >= s["at"], named).otherwise(s["done"]).alias("done"),
        )

    def finish(s: Column) -> Column:
        return F.concat(s["done"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text")))

    found = find_spans(docs).withColumn("_spans", all_spans(codes))
    clean = F.when(F.size("_spans") > 0, F.aggregate("_spans", state, step, finish)).otherwise(F.col("text"))
    found = found.withColumn("text", clean)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast("long"))
    return found.select(*docs.columns)
