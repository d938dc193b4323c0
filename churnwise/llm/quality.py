"""Learn readable quality rules from labelled documents and apply them as a Spark expression.

A document is described by a few statistics: how many words and symbols it has, how much of it is
repeated, and so on.  Sequential covering learns an ordered list of rules from them.  A rule is a
conjunction of thresholds, such as ``symbols_per_word > 0.8 AND repeated_words <= 0.1``.  It grows on two
thirds of the labelled documents, one condition at a time, and is pruned on the last third; the
documents it covers are set aside before the next rule.  All counts are Spark aggregations; what the
driver sees is a table of counts per statistic and threshold.

Rules describe bad documents only, and must be right on almost all that they cover, so a clean
document is kept unless it looks like a kind of junk that was labelled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import fold, read_table, stored

#: Words found twice or more in windows of this many words count as repeated.
WINDOW = 3
#: Shares of a class at which thresholds are tried.
SHARES = [i / 16 for i in range(17)]
MAX_RULES, MAX_CONDITIONS = 24, 4
#: A rule must be right on this share of what it covers, and cover this many bad documents.
RIGHT, COVERED = 0.95, 3

#: What rules are about, as shares, so that they hold for texts of any length.
FEATURES = {
    "words": "n_words",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts of each document's text: ``doc_id``, the five of ``COUNTS``, and lines, marks, capitals and digits.

    A null text counts as an empty one, with all counts 0.
    """
    space = r"[\x20\x09-\x0D]+"
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id", F.filter(F.split("text", space), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\x0c\r")) != "").alias("lines"),
        *[F.regexp_count("text", F.lit(p)).alias(n) for n, p in (("n_symbols", "[#*$%&|<>]"), ("n_marks", "[!?]"), ("n_capitals", r"\p{Lu}"), ("n_digits", "[0-9]"))],
    )
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    window = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)]))
    counted = split.withColumn("windows", window).select(
        "doc_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), "n_symbols", "n_marks", "n_capitals", "n_digits", "windows",
    )
    # Most texts repeat no window and need no sorting.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.when(again, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))).otherwise(F.array())
    sorted_ = counted.withColumn("places", places).drop("windows")
    twin = F.filter("places", lambda x, j: F.coalesce(x["h"] == F.get("places", j + 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get("places", j - 1)["h"], F.lit(False)))
    found = sorted_.withColumn("starts", F.array_sort(F.transform(twin, lambda x: x["at"]))).drop("places")
    # A window covers its own words up to the start of the next repeated one.
    covers = F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    repeated = F.aggregate(covers, F.lit(0), lambda a, b: a + b)
    rest = [c for c in found.columns if c not in ("doc_id", "starts")]
    return found.select("doc_id", *[F.col(c).cast("long").alias(c) for c in rest], repeated.cast("long").alias("n_repeat_words"))


@dataclass(frozen=True)
class Condition:
    """One threshold on a statistic."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature]).cast("double")
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule], F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """The decision list as an expression on the counts: false at the first rule that holds, else true."""
    keep = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        keep = keep.when(holds(rule), F.lit(False))
    return keep.otherwise(F.lit(True))


def thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Where each statistic may be cut: half-way between its values at even shares of the good and the bad documents."""
    cuts = [F.percentile_approx(F.expr(e).cast("double"), SHARES, 10000).alias(f) for f, e in FEATURES.items()]
    found = rows.groupBy("bad").agg(*cuts).collect()
    values = {f: sorted({v for r in found for v in r[f]}) for f in FEATURES}
    return {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}


def best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition that gains most information on bad documents, from one count per statistic and threshold."""
    names = list(cuts)

    def place(name: str) -> Column:
        # A value belongs to the first threshold that is not below it.
        value = F.expr(FEATURES[name]).cast("double")
        return F.size(F.filter(F.array(*[F.lit(t) for t in cuts[name]]), lambda t: t < value))

    places = [place(f) for f in names]
    counts = rows.select("bad", F.posexplode(F.array(*places)).alias("f", "place")).groupBy("f", "place").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    table = {(r.f, r.place): (r.bad, r.good) for r in counts.collect()}
    best: tuple[float, Condition] | None = None
    for f, name in enumerate(names):
        per = [table.get((f, i), (0, 0)) for i in range(len(cuts[name]) + 1)]
        all_bad, all_good = (sum(p[k] for p in per) for k in (0, 1))
        bad = good = 0
        for i, threshold in enumerate(cuts[name]):
            bad, good = bad + per[i][0], good + per[i][1]
            for above, p, n in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                if p and p + n < all_bad + all_good:
                    gain = p * (log2(p / (p + n)) - log2(all_bad / (all_bad + all_good)))
                    if gain > (best[0] if best else 1e-9):
                        best = gain, Condition(name, above, threshold)
    return best[1] if best else None


def pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The beginning of a rule that does best on the pruning third, with the bad and good documents it covers there."""
    counts = []
    for n in range(1, len(rule) + 1):
        inside = holds(rule[:n])
        counts += [F.count_if(inside & F.col("bad")).alias(f"bad{n}"), F.count_if(inside & ~F.col("bad")).alias(f"good{n}")]
    found = rows.agg(*counts).first()
    scored = [((found[f"bad{n}"] - found[f"good{n}"]) / max(1, found[f"bad{n}"] + found[f"good{n}"]), -n) for n in range(1, len(rule) + 1)]
    n = -max(scored)[1]
    return rule[:n], found[f"bad{n}"], found[f"good{n}"]


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn the ordered rules for bad documents from all labelled ones.

    ``statistics`` is as ``text_statistics`` returns it; ``labels`` has ``doc_id`` and ``quality``, 0 for a bad
    document.  Rows with a null in either are skipped.  Without labels of both kinds there are no rules.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rows = stored(statistics.join(known, "doc_id").withColumn("part", fold("doc_id", 3)), "labelled")
    cuts = thresholds(rows)
    rules: list[Rule] = []
    left = rows
    while len(rules) < MAX_RULES:
        grown: Rule = ()
        inside = left.where("part > 0")
        while len(grown) < MAX_CONDITIONS and (step := best_condition(inside, cuts)):
            grown, inside = (*grown, step), inside.where(step.column())
        if not grown:
            break
        rule, bad, good = pruned(left.where("part = 0"), grown)
        if bad < COVERED or bad < RIGHT * (bad + good):
            break
        rules.append(rule)
        left = left.where(~holds(rule))
    return rules


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, for short or mostly repeated texts, and ``kept``, false for those and where a rule holds."""
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge every stored document by rules learned from the stored labels.

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed`` and ``kept``.
    """
    statistics = stored(text_statistics(read_table(spark, root, "documents").select("doc_id", "text")), "statistics")
    rules = learn_rules(statistics, read_table(spark, root, "labels").select("doc_id", "quality"))
    return judge(statistics, rules).select("doc_id", *COUNTS, "base_failed", "kept")
