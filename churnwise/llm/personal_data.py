"""Find and remove personal data, and terms that give it away.

E-mail and IP addresses, card numbers and phone numbers are found by their form.  Removing them is not
enough if other words reveal them: a name that always stands next to one address discloses
that address wherever it occurs.  The corpus tells which words do.  A term is removed from all
documents if at least half of the documents that hold it also hold one certain value near it,
which is far more than that value's share of all documents, and if the two meet in several
different texts.  Copies and near copies count as one text, so they neither prove a term nor hide it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table, small_side, stored

#: Patterns by kind.  Runs are taken whole and not tried again from within, which is as good and linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
#: Marks around matches; where a text has them itself, a third character stands in for them.
OPEN, CLOSE, OTHER = "\ue000", "\ue001", "\ue002"
#: Pieces of a text gone through together; an even number, since every second piece is a match.
STRETCH = 128
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
#: Characters on each side of a value in which terms may give it away.
NEAR = 60
#: Different texts in which a term and a value meet, at least.
MEETINGS = 3
#: Texts that share half of their runs of five words are copies.  So many runs are compared.
RUN, COPIED, RUNS = 5, 0.5, 64
#: Share of a term's documents that hold the value, and information gained about it in bits.
SHARE, BITS = 0.5, 4.0
WORD_EDGE = r"[^\p{L}\p{N}]+"


def matches(text: Column, kind: str, pattern: str | Column) -> Column:
    """All matches of a pattern as spans, in code points with the end excluded."""
    plain = F.translate(F.coalesce(text, F.lit("")), OPEN + CLOSE, OTHER * 2)
    pieces = F.split(F.regexp_replace(plain, F.lit(pattern), F.lit(f"{OPEN}$0{CLOSE}")), f"[{OPEN}{CLOSE}]")

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"), piece.alias("value"))
        spans = F.when(state["inside"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(SPANS).alias("spans"))

    def placed(all_pieces: Column) -> Column:
        # Lists grow by copying, so pieces are gone through in short stretches, each counted from its own start.
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_pieces), F.lit(1)), F.lit(STRETCH))
        return F.transform(starts, lambda i: F.aggregate(F.slice(all_pieces, i, STRETCH), start, step))

    def moved(stretches: Column) -> Column:
        def shifted(stretch: Column, k: Column) -> Column:
            before = F.aggregate(F.slice(stretches, F.lit(1), k), F.lit(0), lambda n, other: n + other["at"])
            # Inside an array the sum is taken once, not once for each span.
            return F.flatten(F.transform(F.array(before), lambda by: F.transform(stretch["spans"], lambda s: F.struct(
                s["kind"].alias("kind"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value")
            ))))

        return F.flatten(F.transform(stretches, shifted))

    # Likewise, texts are split and gone through once.
    return F.transform(F.transform(F.array(pieces), placed), moved)[0]


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":

        def luhn(i: Column) -> Column:
            d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
            return F.when(d > 9, d - 9).otherwise(d)

        total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + luhn(i))
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def valid_span(kind: str, span: Column) -> Column:
    return is_valid(kind, span["value"])


def values(text: Column) -> Column:
    """Spans of all personal data in a text, by kind and then by place."""
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = []
    for kind, pattern in PATTERNS.items():
        spans = F.filter(matches(text, kind, pattern), partial(valid_span, kind))
        found.append(F.when(needs.get(kind, text.rlike("[0-9]")), spans).otherwise(F.array().cast(SPANS)))
    return F.concat(*found)


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), WORD_EDGE), lambda w: F.length(w) >= 3)


def runs(text: Column) -> Column:
    """The smallest hashes of a text's runs of five words, a fair sample by which copies are told."""

    def of(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(own) - RUN + 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(own, i, RUN)))

    # Inside an array the words are split once, not once for each run.
    hashes = F.transform(F.array(F.split(F.trim(F.lower(text)), r"\s+")), of)[0]
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, RUNS)


def are_copies(a: str, b: str) -> Column:
    """Whether two texts, given by their :func:`runs`, share enough of them."""
    either = F.slice(F.array_sort(F.array_union(a, b)), 1, RUNS)
    return F.size(F.array_intersect(F.array_intersect(either, F.col(a)), F.col(b))) >= COPIED * F.size(either)


def in_different_texts(meetings: DataFrame) -> DataFrame:
    """Terms that meet a value in enough texts of which none is a copy of another.

    ``meetings`` has ``value, term, runs``.  In each round one text of a pair is taken and its copies go.
    """
    for _ in range(MEETINGS - 1):
        taken = stored(meetings.groupBy("value", "term").agg(F.min("runs").alias("taken")), "taken")
        meetings = stored(meetings.join(small_side(taken), ["value", "term"]).where(~are_copies("runs", "taken")).drop("taken"), "others")
    return meetings.select("term").distinct()


def revealing_terms(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Documents (``row``) with the terms in them that disclose a value: ``row, terms``.

    ``found`` has ``row, spans, text`` of the documents with values, ``documents`` has ``row, text``.
    """
    each = found.select("row", F.xxhash64("text").alias("copy"), F.concat(F.lit(" "), "text", F.lit(" ")).alias("text"), F.explode("spans").alias("s"))
    begin = F.greatest(F.lit(0), F.col("s.start") - NEAR)
    before = F.substring("text", begin + 1, F.col("s.start") + 1 - begin)
    after = F.substring("text", F.col("s.end") + 2, F.lit(NEAR + 1))
    # The outermost words may be cut and are left out; at either end of a text they are empty.
    around = F.concat(F.split(F.lower(before), WORD_EDGE), F.array(F.lit("")), F.split(F.lower(after), WORD_EDGE))
    near = each.select("row", "copy", F.xxhash64("s.value").alias("value"), around.alias("w"))
    met = near.select("row", "copy", "value", F.explode(F.expr("array_distinct(filter(slice(w, 2, size(w) - 2), t -> length(t) >= 3))")).alias("term"))
    pairs = met.groupBy("value", "term").agg(F.countDistinct("copy").alias("texts"))
    pairs = stored(pairs.where(F.col("texts") >= MEETINGS).select("value", "term"), "meetings")
    held = documents.select("row", F.explode(F.array_distinct(words(F.col("text")))).alias("term"))
    # Common words stand near many values, so documents are counted before any term is joined to them.
    holders = held.groupBy("term").agg(F.count("*").alias("documents"))
    together = stored(met.join(small_side(pairs), ["value", "term"]).groupBy("value", "term").agg(F.countDistinct("row").alias("both")), "together")
    common = each.groupBy(F.xxhash64("s.value").alias("value")).agg(F.countDistinct("row").alias("with_value"))
    share = F.col("both") / F.col("documents")
    bits = F.log2(share * documents.count() / F.col("with_value"))
    likely = together.join(holders, "term").join(common, "value").where((share >= SHARE) & (bits >= BITS))
    likely = stored(likely.select("value", "term"), "likely")
    shown = stored(met.join(small_side(likely), ["value", "term"]).select("copy", "value", "term").distinct(), "shown")
    copies = stored(shown.select("copy").distinct(), "copies")
    texts = found.select(F.xxhash64("text").alias("copy"), "text").join(small_side(copies), "copy").select("copy", runs(F.col("text")).alias("runs"))
    telling = in_different_texts(stored(shown.join(texts.dropDuplicates(["copy"]), "copy").select("value", "term", "runs"), "runs"))
    return held.join(small_side(stored(telling, "telling")), "term").groupBy("row").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def all_spans(documents: DataFrame) -> DataFrame:
    """Add ``spans``, all that must go from a text, and ``found``, the part that is personal data by form."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.struct("*").alias("document"), text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    with_values = stored(rows.select("row", "text", values(F.col("text")).alias("spans")).where("size(spans) > 0").dropDuplicates(["row"]), "values")
    telling = stored(revealing_terms(with_values, rows.select("row", "text")), "telling").withColumnRenamed("row", "_row")
    joined = rows.join(small_side(telling), F.col("row") == F.col("_row"), "left").withColumn("found", values(F.col("text")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    free = F.filter(matches(F.col("text"), TERM, pattern), lambda t: ~F.exists("found", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return joined.select("document", "found", F.when(F.col("terms").isNull(), F.col("found")).otherwise(F.concat("found", free)).alias("spans"))


def sanitise(documents: DataFrame) -> DataFrame:
    """Documents with personal data replaced by its kind in brackets and revealing terms removed.

    Columns stay as they are but for ``text`` and, if there is one, ``n_chars``.  A null text stays null.
    """
    marked = all_spans(documents)
    text = F.col("document.text")

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        name = F.when((span["kind"] == TERM) | (span["start"] < state["at"]), "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(F.concat(state["out"], between, name).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begun = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate(ordered, begun, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    new = F.when(F.size("spans") > 0, clean).otherwise(text)
    out = marked.select("document.*", new.alias("_clean"))
    changed = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast("long")}
    return out.select(*[changed[c].alias(c) if c in changed else out[c] for c in documents.columns])


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document (null text: none).

    Returns ``doc_id``, the number of e-mail and IP addresses, cards and phones, a hash of their
    places, and ``spans`` with the places of revealing terms as well.
    """
    marked = all_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return marked.select("document.doc_id", *counts, F.sha2(as_text(F.col("found")).cast("binary"), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
