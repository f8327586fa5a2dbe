"""Personal data and secrets in texts, by format and by bootstrapped context.

E-mail addresses, IP addresses, card and phone numbers are found by their format. They, and keys in
well-known formats, are the seeds of a search for identifiers of other forms: what stands
before a value, as in `token = "..."`, is a lexical pattern. Patterns and values form a graph.
A pattern is trusted as far as its values are, and a value as far as the
patterns before it, in turns that start from the seeds and end when no more patterns gain
trust; values after trusted patterns are reported. All of it is Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import checkpoint

#: The formats. A match can begin only where a run of its characters begins or the match before
#: it ended, and runs are never given back: long runs without a match cost one look.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without these holds no match.
HINTS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]"}
#: Keys in known formats: cloud and code hosts, payment and chat services.
KEYS = r"(?:AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|[rs]k_live_[A-Za-z0-9]{24,}+|xox[abp]-[0-9A-Za-z-]{20,}+)"
#: Hexadecimal numbers of the lengths that keys have. Checksums and commit ids look the same, so these say something only after a label.
HEX_KEYS = r"(?:[0-9a-f]{64}|[0-9a-f]{40}|[0-9a-f]{32})"
#: Labels with one of these words name a checksum or a version.
PUBLIC_LABELS = r"(?:md5|sha[0-9]*|checksum|digest|hash|commit|revision|etag|fingerprint)"
#: One of them wherever it stands, but not as a part of a longer word or before the @ of an address.
SECRET = rf"(?<![A-Za-z0-9_]){KEYS}(?![A-Za-z0-9_@])"
#: A label, a mark and a value.
LABELLED = r"(?<![\p{L}\p{N}_-])(\p{L}[\p{L}\p{N}_-]*+)\s{0,3}+([:=#])\s{0,3}+[\"']?+([^\s\"'<>,;]++)"
#: Marks that close a sentence or a bracket after a value, and are no part of it.
CLOSING = r"[.!?:)\]}]+$"
#: The trust a pattern needs; what it is short of trust by, in values.
TRUSTED, DOUBT = 0.75, 1.0

#: Columns that are there only while texts meet what was found in them.
KEY, FOUND = "key of the text", "found in the text"

SPAN = "array<struct<kind:string,start:int,end:int>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use() names it."""
    return F.transform(F.array(value), use)[0]


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    def add(total: Column, at: Column) -> Column:
        twice = F.substring(digits, -at, F.lit(1)).cast("int") * (F.lit(2) - at % 2)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, "[.]"), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _once(F.translate(match, " -", ""), lambda d: F.when(F.length(d).between(13, 19), _passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _cut(text: Column, pattern: str) -> Column:
    """The text as array<struct<before, match>>, in order; what follows the last match is left out."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _once(matches, lambda m: F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(m)), m, lambda a, b: F.struct(a.alias("before"), b.alias("match"))))


def _placed(cuts: Column) -> Column:
    """array<struct<match, start, end>> in characters, of _cut()."""
    none = F.expr("cast(array() as array<struct<match:string,start:int,end:int>>)")

    def step(state: Column, cut: Column) -> Column:
        start = state["at"] + F.length(cut["before"])
        end = start + F.length(cut["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(cut["match"].alias("match"), start.alias("start"), end.alias("end")))).alias("spans"))

    return F.aggregate(cuts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def by_format(text: Column, kind: str) -> Column:
    """SPAN of all personal data of a kind, in order."""
    spans = F.filter(_placed(_cut(text, FORMATS[kind])), lambda s: _valid(kind, s["match"]))
    named = F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.when(text.rlike(HINTS[kind]), named).otherwise(F.expr(f"cast(array() as {SPAN})"))


def _secrets(text: Column) -> Column:
    """SPAN of all keys in known formats, in order."""
    spans = F.transform(_placed(_cut(text, SECRET)), lambda s: F.struct(F.lit("secret").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.when(text.rlike(SECRET), spans).otherwise(F.expr(f"cast(array() as {SPAN})"))


def _labelled(docs: DataFrame, text: str) -> DataFrame:
    """(KEY, number, pattern, value, start, end, after) of every labelled value; equal texts count once.

    after is the number of closing marks behind the value.
    """
    texts = docs.where(F.col(text).rlike(LABELLED)).select(F.sha2(text, 256).alias(KEY), F.posexplode(_placed(_cut(F.col(text), LABELLED))).alias("number", "span"))
    part = lambda k: F.regexp_extract("span.match", LABELLED, k)
    values = texts.select(KEY, "number", F.concat(F.lower(part(1)), part(2)).alias("pattern"), part(3).alias("whole"), "span.end")
    return values.withColumn("value", F.regexp_replace("whole", CLOSING, "")).select(
        KEY, "number", "pattern", "value", (F.col("end") - F.length("whole")).alias("start"),
        (F.col("end") - F.length("whole") + F.length("value")).alias("end"), (F.length("whole") - F.length("value")).alias("after"),
    ).dropDuplicates([KEY, "number"])


def _seed_kind(pattern: Column, value: Column) -> Column:
    key = value.rlike(f"^{KEYS}$") | (value.rlike(f"^{HEX_KEYS}$") & ~pattern.rlike(PUBLIC_LABELS))
    kind = F.when(key, "secret")
    for name, form in FORMATS.items():
        kind = kind.when(value.rlike(f"^{form}$"), F.when(_valid(name, value), name))
    return kind


class Contexts:
    """The labelled values of a corpus and the patterns that it trusts."""

    def __init__(self, docs: DataFrame, text: str = "text"):
        self.values = checkpoint(_labelled(docs, text))
        self.patterns = trusted_patterns(self.values)

    def found(self) -> DataFrame:
        """(KEY, FOUND: array<struct<kind, start, end, number, after>>) of texts with values after trusted patterns.

        A secret can be any word, as passwords are; other kinds have a digit.
        """
        looks_right = (F.col("kind") == "secret") | F.col("value").rlike("[0-9]")
        hits = self.values.where(F.length("value") >= 6).join(self.patterns, "pattern").where(looks_right)
        return hits.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end", "number", "after"))).alias(FOUND))


def trusted_patterns(values: DataFrame) -> DataFrame:
    """(pattern, kind, trust) of the patterns in values (pattern, value) that stand before personal data.

    Trust is the summed trust in a pattern's distinct values over their number and DOUBT. Values
    without a digit, such as words after a colon, are never trusted but count. A value that is no seed
    has the kind of the most trusted pattern before it. Patterns keep the trust they were accepted with,
    so a turn that accepts none changes nothing, and is the last.
    """
    edges = checkpoint(values.select("pattern", "value").distinct().withColumn("seed", _seed_kind(F.col("pattern"), F.col("value"))))
    # Only these can gain trust; seeds have it, and words never do.
    open_to_trust = F.col("seed").isNull() & F.col("value").rlike("[0-9]")
    trusted, scored = None, edges.select("pattern", F.col("seed").alias("kind"), F.col("seed").isNotNull().cast("double").alias("trust"))
    while True:
        patterns = scored.groupBy("pattern").agg(F.mode("kind", True).alias("kind"), (F.sum("trust") / (F.count("*") + DOUBT)).alias("trust")).where(F.col("trust") >= TRUSTED)
        new = checkpoint(patterns if trusted is None else patterns.join(trusted, "pattern", "left_anti"))
        if new.isEmpty():
            return new if trusted is None else trusted
        trusted = new if trusted is None else checkpoint(trusted.unionByName(new))
        # A value is doubted only if all patterns before it are.
        doubt = F.greatest(F.lit(1e-6), 1 - F.col("trust"))
        by_value = edges.where(open_to_trust).join(trusted, "pattern").groupBy("value").agg(
            F.max(F.struct("trust", "kind"))["kind"].alias("kind"), (1 - F.exp(F.sum(F.log(doubt)))).alias("trust"))
        settled = edges.where(~open_to_trust).select("pattern", F.col("seed").alias("kind"), F.col("seed").isNotNull().cast("double").alias("trust"))
        gained = edges.where(open_to_trust).join(by_value, "value", "left").select("pattern", "kind", F.coalesce("trust", F.lit(0.0)).alias("trust"))
        scored = settled.unionByName(gained)


def _with_found(docs: DataFrame, contexts: Contexts, text: str) -> DataFrame:
    """docs with FOUND of their texts; only texts with labelled values meet the others' findings."""
    labelled = F.coalesce(F.col(text).rlike(LABELLED), F.lit(False))
    found = contexts.found()
    none = F.lit(None).cast(found.schema[FOUND].dataType)
    some = docs.where(labelled).withColumn(KEY, F.sha2(text, 256)).join(found, KEY, "left").drop(KEY)
    return docs.where(~labelled).withColumn(FOUND, none).unionByName(some)


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """(all columns but the text, by_format, by_context), both SPAN, in characters, of each row of docs.

    Null and empty texts hold nothing; repeated rows get equal spans. by_format is ordered by kind
    and start, and by_context, which also has the keys in known formats, holds no span that meets one of by_format, but for secrets with such a span inside. Columns named by_format
    or by_context are replaced.
    """
    docs = docs.drop("by_format", "by_context").withColumn(text, F.coalesce(text, F.lit("")))
    formats = F.concat(*(by_format(F.col(text), kind) for kind in FORMATS))
    spans = F.transform(F.coalesce(F.col(f"`{FOUND}`"), F.expr("cast(array() as array<struct<kind:string,start:int,end:int,number:int,after:int>>)")), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    out = _with_found(docs, Contexts(docs, text), text).withColumn("by_format", formats)
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    both = lambda found: F.concat(found, F.filter(_secrets(F.col(text)), lambda s: ~F.exists(found, lambda f: meet(s, f))))
    # Digits inside a longer key can pass for a card number.
    longer = lambda s, f: (s["kind"] == "secret") & (s["start"] <= f["start"]) & (s["end"] >= f["end"]) & (s["end"] - s["start"] > f["end"] - f["start"])
    new = lambda s: ~F.exists("by_format", lambda f: meet(s, f) & ~longer(s, f))
    return out.withColumn("by_context", F.filter(_once(spans, both), new)).drop(text, FOUND)


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with personal data replaced by its kind in brackets, such as [email]. A null text stays null.

    Values found by context go first, then keys in known formats, then each other format in turn, in what the others left.
    """
    given = docs.columns
    out = _with_found(docs, Contexts(docs, text), text)

    def by_context(cuts: Column) -> Column:
        def swap(cut: Column, number: Column) -> Column:
            return _once(F.get(F.filter(F.col(f"`{FOUND}`"), lambda f: f["number"] == number), F.lit(0)), lambda f: F.when(
                f.isNull(), cut["match"]).otherwise(F.concat(
                    F.substring(cut["match"], F.lit(1), F.length(cut["match"]) - f["after"] - f["end"] + f["start"]), F.lit("["), f["kind"], F.lit("]"),
                    F.substring(cut["match"], F.length(cut["match"]) - f["after"] + 1, f["after"]))))
        return F.transform(cuts, lambda c, k: F.struct(c["before"].alias("before"), swap(c, k).alias("match")))

    def joined(text_now: Column, pattern: str, swap: Callable[[Column], Column]) -> Column:
        cuts = _cut(text_now, pattern)
        rest = F.element_at(F.split(text_now, pattern, -1), -1)
        return F.concat(F.array_join(F.transform(swap(cuts), lambda c: F.concat(c["before"], c["match"])), ""), rest)

    out = out.withColumn(text, F.when(F.col(f"`{FOUND}`").isNull(), F.col(text)).otherwise(joined(F.col(text), LABELLED, by_context)))
    hidden = lambda cuts: F.transform(cuts, lambda c: F.struct(c["before"].alias("before"), F.lit("[secret]").alias("match")))
    out = out.withColumn(text, F.when(F.col(text).rlike(SECRET), joined(F.col(text), SECRET, hidden)).otherwise(F.col(text)))
    for kind, pattern in FORMATS.items():
        swap = lambda cuts, kind=kind: F.transform(cuts, lambda c: F.struct(c["before"].alias("before"), F.when(_valid(kind, c["match"]), f"[{kind}]").otherwise(c["match"]).alias("match")))
        out = out.withColumn(text, F.when(F.col(text).rlike(HINTS[kind]), joined(F.col(text), pattern, swap)).otherwise(F.col(text)))
    return out.select([F.col(f"`{c}`") for c in given])
