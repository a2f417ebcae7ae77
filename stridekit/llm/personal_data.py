"""Find personal data with column expressions only: patterns first, then contexts.

E-mail addresses, IP addresses, card and phone numbers are found by patterns and checks
(part sizes, the Luhn sum, digit counts). They are also the seeds of a bootstrap that looks
for identifiers the patterns miss, such as a card number with a mistyped digit, a phone number
without its country code or an address on a local host:

* every number or address that looks like one of the kinds is an instance, and the words
  around it are the lexical patterns that extract it: the word before it, the two words
  before it, and the words on both sides;
* a pattern is scored by the known personal data of its kind among the distinct instances that
  speak for or against it: known data of other kinds and numbers that cannot be of the kind, such
  as short ones and dates, speak against it, unknown ones that may be of the kind do not. It
  needs ``MIN_SEEDS`` known ones and a share of ``CONFIDENCE`` to count;
* an unknown instance joins the known ones if a pattern that counts extracts it, as the kind
  with the most support. Scoring starts again until nothing joins.

Patterns and instances are aggregated tables joined by key; no text is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import store
from stridekit.sources.tables import read_table

# Possessive repeats and a start at the edge of a run keep long runs of one sort of character
# linear and off the call stack; ``\G`` lets a match begin where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
KINDS = tuple(PATTERNS)
# Something with an @, or digits with little between them.
INSTANCE = r"(?<![\w@.%+-])(?:[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+|[+(]?[0-9](?:[\x20().-]{0,2}[0-9])*+(?![\w@]))"

MIN_SEEDS = 5
CONFIDENCE = 0.9
# Dates, spans of years and decimal fractions are never identifiers.
PLAIN_NUMBER = (
    r"^(?:(?:19|20)[0-9]{2}([-./])[01]?[0-9]\1[0-3]?[0-9](?:\x20[0-9]{1,2})?|[0-3]?[0-9]([-./])[0-3]?[0-9]\2(?:19|20)[0-9]{2}"
    r"|(?:19|20)[0-9]{2}\x20?-\x20?(?:19|20)[0-9]{2}|[0-9]{1,2}\.[0-9]+)$"
)
BLOCK = 200
NEAR = 60
WORD = r"([\p{L}\p{M}_]++)"
GAP = r"[^\p{L}\p{M}_]"
_SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """Leftmost non-overlapping matches with their places in code points and the text around them.

    Splitting at the pattern gives the gaps between the matches; running lengths of gaps and
    matches give the places. ``possible`` is a cheap test that texts without a match mostly fail.
    """
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    begin = lambda at: F.struct(at.alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        around = F.right(pair["gap"], F.lit(NEAR)).alias("before"), F.left(pair["next"], F.lit(NEAR)).alias("after")
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), *around)
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(blocks, block):
        return F.concat(blocks, F.array(F.aggregate(block, begin(F.element_at(blocks, -1)["at"]), add)))

    # Adding to an array copies it, so many matches are taken in blocks.
    after = F.slice(gaps, F.lit(2), F.size(gaps))
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value"), after.alias("next")), lambda p: p["value"].isNotNull())
    blocks = F.transform(F.array(pairs), lambda p: F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / BLOCK).cast("int")), lambda i: F.slice(p, i * BLOCK + 1, F.lit(BLOCK))))
    spans = F.aggregate(F.flatten(blocks), F.array(begin(F.lit(0))), add_block, lambda found: F.flatten(found["spans"]))
    return F.when(possible, spans).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(value: Column) -> dict[str, Column]:
    """For each kind, whether a match of its pattern passes the kind's check."""
    n_digits = F.length(_digits(value))
    small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), small),
        "card": n_digits.between(13, 19) & _luhn(value),
        "phone": n_digits.between(9, 15),
    }


def _base_spans(text: Column) -> dict[str, Column]:
    """Column of valid spans for each kind."""
    possible = {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike(r"[0-9]\.[0-9]+\.[0-9]"),
        "card": text.rlike(r"[0-9](?:[ -]?[0-9]){12}"),
        "phone": F.contains(text, F.lit("+")),
    }
    valid = lambda kind: lambda s: _valid(s["value"])[kind]
    return {kind: F.filter(_matches(text, PATTERNS[kind], possible[kind]), valid(kind)) for kind in KINDS}


def _with_base(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.xxhash64("text").alias("mark"), text.alias("text"))
    return found.select("doc_id", "mark", "text", *[spans.alias(kind) for kind, spans in _base_spans(F.col("text")).items()])


def _looks_like(value: Column) -> dict[str, Column]:
    """For each kind, whether an instance may be of it although no pattern says so."""
    digits, address = F.length(_digits(value)), F.contains(value, F.lit("@"))
    number = ~address & ~value.rlike(PLAIN_NUMBER)
    return {
        "email": address,
        "ip": value.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"),
        "card": number & digits.between(12, 19),
        "phone": number & digits.between(7, 15),
    }


def _instances(found: DataFrame) -> DataFrame:
    """Instances and other numbers with the words around them and, if they are known personal data, their kind."""
    spans = _matches(F.col("text"), INSTANCE, F.col("text").rlike("[0-9@]"))
    rows = found.select("doc_id", "mark", F.explode(spans).alias("w"))
    valid = _valid(F.col("w.value"))
    kind = F.coalesce(*[F.when(F.col("w.value").rlike(f"^(?:{PATTERNS[k]})$") & valid[k], F.lit(k)) for k in KINDS])
    return rows.select("doc_id", "mark", "w.start", "w.end", "w.value", _contexts(F.col("w")).alias("contexts"), kind.alias("kind"))


def _contexts(span: Column) -> Column:
    """The patterns that extract a span, with ``*`` in its place: ``call *``, ``please call *``
    and ``call * today``. Without a word before it there is none."""
    before = F.lower(F.regexp_extract(span["before"], f"{WORD}{GAP}*+$", 1))
    second = F.lower(F.regexp_extract(span["before"], f"{WORD}{GAP}++{WORD}{GAP}*+$", 1))
    after = F.lower(F.regexp_extract(span["after"], f"^{GAP}*+{WORD}", 1))
    longer = F.when(second != "", F.concat_ws(" ", second, before, F.lit("*"))), F.when(after != "", F.concat_ws(" ", before, F.lit("*"), after))
    return F.when(before != "", F.array_compact(F.array(F.concat_ws(" ", before, F.lit("*")), *longer)))


def _best(scores: dict[str, Column]) -> Column:
    """The kind with the highest score, as ``score, kind``."""
    return F.greatest(*[F.struct(score.cast("double").alias("score"), F.lit(kind).alias("kind")) for kind, score in scores.items()])


def _discover(instances: DataFrame) -> DataFrame:
    """``_value, _kind`` of instances that are personal data by the patterns they stand in."""
    edges = instances.select("value", "kind", F.explode("contexts").alias("context")).groupBy("value", "context").agg(F.min("kind").alias("kind"))
    edges = store(edges, "instances")
    seeds = edges.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind"))
    edges = edges.select("value", "context")
    learned = seeds.limit(0)
    while True:
        known = seeds.union(learned).toDF("_value", "kind")
        joined = edges.join(known, F.col("value") == F.col("_value"), "left")
        fits = _looks_like(F.col("value"))
        against = {k: F.count_if(F.when(F.col("kind").isNull(), ~fits[k]).otherwise(F.col("kind") != k)) for k in KINDS}
        patterns = joined.groupBy(F.col("context").alias("_context")).agg(
            *[F.struct(F.count_if(F.col("kind") == k).alias("seeds"), against[k].alias("against")).alias(k) for k in KINDS]
        )
        # The kind with the most seeds, then with the least against it.
        sign = F.greatest(*[F.struct(F.col(k)["seeds"].alias("seeds"), (-F.col(k)["against"]).alias("minus"), F.lit(k).alias("kind")) for k in KINDS])
        patterns = patterns.select("_context", sign.alias("s")).select("_context", "s.seeds", "s.minus", F.col("s.kind").alias("sign"))
        counts = (F.col("seeds") >= MIN_SEEDS) & (F.col("seeds") >= CONFIDENCE * (F.col("seeds") - F.col("minus")))
        unknown = joined.where("kind is null").join(patterns.where(counts), F.col("context") == F.col("_context"))
        support = {k: F.sum(F.when((F.col("sign") == k) & fits[k], F.col("seeds")).otherwise(0)) for k in KINDS}
        best = unknown.groupBy("value").agg(_best(support).alias("best")).where("best.score > 0")
        fresh = store(best.select("value", F.col("best.kind").alias("kind")), "learned")
        if fresh.isEmpty():
            return learned.toDF("_value", "_kind")
        learned = learned.union(fresh)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, mark, email, ip, card, phone, learned`` for every row of ``docs`` (``doc_id, text``).

    The four columns hold the spans that the patterns find (``start``, ``end``, ``value``;
    places in code points, end exclusive) and ``learned`` those that contexts add, with their
    likely ``kind``. ``mark`` is a hash of the text that tells rows with one id apart. Null
    and empty texts have none; repeated rows are answered each; other columns are ignored.
    """
    found = _with_base(docs)
    instances = _instances(found)
    unknown = instances.where(F.col("kind").isNull() & reduce(or_, _looks_like(F.col("value")).values())).drop("kind")
    learned = unknown.join(_discover(instances), F.col("value") == F.col("_value")).groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
    learned = learned.agg(F.sort_array(F.collect_set(F.struct("start", "end", F.col("_kind").alias("kind")))).alias("learned"))
    row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))
    free = lambda s: ~reduce(or_, [F.exists(k, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])) for k in KINDS])
    return found.drop("text").join(learned, row, "left").drop("_id", "_mark").withColumn("learned", F.filter("learned", free))


def _listed(kind: str) -> tuple[Column, Column]:
    """The spans of a kind as ``kind:start:end``: those of the patterns, and all."""
    name = lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    base = F.transform(kind, place)
    more = F.transform(F.filter(F.coalesce("learned", F.array().cast("array<struct<start:int,end:int,kind:string>>")), lambda s: s["kind"] == kind), place)
    return F.transform(base, name), F.transform(F.array_sort(F.concat(base, more)), name)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as ``<email>``.

    All columns stay as they are but ``text``. Overlapping spans are replaced together. A null
    text stays null.
    """
    named = lambda kind: lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    spans = [F.transform(kind, named(kind)) for kind in KINDS]
    learned = F.coalesce("learned", F.array().cast("array<struct<start:int,end:int,kind:string>>"))
    found = find_personal_data(docs).select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), F.array_sort(F.concat(*spans, learned)).alias("_spans"))
    found = found.where(F.size("_spans") > 0).distinct()
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_mark"]), "left")
    text, spans = docs["text"], found["_spans"]

    def add(state, span):
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        shown = F.when(span["start"] >= state["at"], F.concat(between, F.lit("<"), span["kind"], F.lit(">"))).otherwise(F.lit(""))
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.concat(state["out"], shown).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    masked = F.when(spans.isNull(), text).otherwise(masked)
    return joined.select(*[masked.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base, everything = zip(*(_listed(kind) for kind in KINDS))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(F.concat(*base), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(*everything), ",").alias("spans"),
    )
