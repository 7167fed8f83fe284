"""Quality filtering by a learned, readable list of threshold rules.

Every document is described by a few counts over its whole text. Documents with
a quality label are summed into a table of binned counts, whose size depends on
the bins alone; sequential covering then learns rules from it: each rule grows
as a conjunction of thresholds on one part of the labels, is pruned on the
other part, and removes what it covers before the next rule is grown. The list
becomes one ordered Spark CASE expression. All of this is DataFrame code.

Nulls and edge cases: a null or empty text has no words and fails the length
rule; repeated rows are judged alike; a null label is no label; without labels
no rule is learned and only the fixed rules reject. Extra columns pass through.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

WORD_BREAK = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Learned features: percentages or sizes, each with the thresholds a rule may use.
FEATURES = {
    "symbols_per_100_words": ("100 * n_symbols / greatest(n_words, 1)", [0, 1, 2, 5, 10, 20, 50, 100]),
    "repeated_words_percent": ("100 * n_repeat_words / greatest(n_words, 1)", [5, 10, 20, 30, 50, 70]),
    "duplicate_lines_per_100_words": ("100 * n_dup_lines / greatest(n_words, 1)", [0, 1, 2, 5, 10, 20]),
    "mean_word_length": ("word_chars / greatest(n_words, 1)", [2, 3, 4, 6, 7, 8, 10, 15]),
}


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    A repeated word stands in a window of three words that occurs more than once in the text.
    """
    own = docs.columns
    steps = docs.withColumns({
        "_words": F.expr(f"array_remove(split(coalesce(`{text}`, ''), '{_sql(WORD_BREAK)}'), '')"),
        "_lines": F.expr(f"filter(split(coalesce(`{text}`, ''), '\\n'), x -> rlike(x, '[^{_sql(WORD_BREAK)[1:-1]}'))"),
        "n_symbols": F.expr(f"cast(length(regexp_replace(coalesce(`{text}`, ''), '[^{SYMBOLS}]+', '')) as bigint)"),
    })
    steps = steps.withColumns({
        "n_words": F.expr("cast(size(_words) as bigint)"),
        "word_chars": F.expr("cast(length(array_join(_words, '')) as bigint)"),
        "n_dup_lines": F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)"),
        "_windows": F.expr(
            "if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3), "
            "i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"
        ),
    })
    steps = steps.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), array(), "
        "sort_array(transform(_windows, (x, i) -> struct(x as h, i as i))))"
    ))
    steps = steps.withColumn("_starts", F.expr(
        "transform(filter(_sorted, (x, i) -> (i > 0 and _sorted[greatest(i - 1, 0)].h = x.h) "
        "or (i < size(_sorted) - 1 and _sorted[least(i + 1, size(_sorted) - 1)].h = x.h)), x -> x.i)"
    ))
    steps = steps.withColumn("n_repeat_words", F.expr(
        "cast(size(array_distinct(concat(_starts, transform(_starts, x -> x + 1), transform(_starts, x -> x + 2)))) as bigint)"
    ))
    return steps.select(*[F.col(f"`{c}`") for c in own], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sql(pattern: str) -> str:
    return pattern.replace("\\", "\\\\")


def fails_fixed_rules() -> Column:
    """Too short, or mostly made of repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """`feature > threshold`, or its opposite."""

    feature: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature][0])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class Cell:
    """Labelled documents that lie between the same thresholds: `bins[k]` thresholds of feature k are exceeded."""

    bins: tuple[int, ...]
    held_back: bool
    bad: int
    good: int


def labelled_cells(counts: DataFrame, labels: DataFrame) -> list[Cell]:
    """Label counts by binned features; the number of cells is bounded by the thresholds, not by the data."""
    bins = [
        F.expr(" + ".join(f"int({value} > {t})" for t in thresholds)).alias(name)
        for name, (value, thresholds) in FEATURES.items()
    ]
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (
        counts.where(~fails_fixed_rules()).select("doc_id", *bins).join(known, "doc_id")
        .groupBy(*FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back"))
        .agg(F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good"))
        .collect()
    )
    return [Cell(tuple(r[name] for name in FEATURES), r["held_back"], int(r["bad"]), int(r["good"])) for r in rows]


def _covers(rule: Rule, cell: Cell) -> bool:
    names = list(FEATURES)
    for c in rule:
        k = names.index(c.feature)
        if (cell.bins[k] > FEATURES[c.feature][1].index(c.threshold)) != c.above:
            return False
    return True


def _count(rule: Rule, cells: list[Cell]) -> Counter:
    total: Counter = Counter(bad=0, good=0)
    for cell in cells:
        if _covers(rule, cell):
            total["bad"] += cell.bad
            total["good"] += cell.good
    return total


def _precision(found: Counter) -> float:
    return (found["bad"] + 1) / (found["bad"] + found["good"] + 2)


def learn_rules(cells: list[Cell], min_precision: float = 0.9, min_bad: int = 3, max_rules: int = 16) -> list[Rule]:
    """Sequential covering of the bad documents; rules come in the order in which they were learned."""
    options = [Condition(name, t, above) for name, (_, ts) in FEATURES.items() for t in ts for above in (True, False)]
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = [c for c in cells if not any(_covers(r, c) for r in rules)]
        grow, prune = [c for c in left if not c.held_back], [c for c in left if c.held_back]
        rule: Rule = ()
        while (now := _count(rule, grow))["good"]:
            best = max(
                ((_gain(now, _count((*rule, c), grow)), c.threshold if c.above else -c.threshold, c) for c in options if c not in rule),
                key=lambda x: x[:2],  # of equal conditions the one that covers less
            )
            if best[0] <= 0:
                break
            rule = (*rule, best[2])
        while len(rule) > 1:
            shorter = max((tuple(c for c in rule if c is not out) for out in rule), key=lambda r: _precision(_count(r, prune)))
            if _precision(_count(shorter, prune)) < _precision(_count(rule, prune)):
                break
            rule = shorter
        found = _count(rule, left)
        if not rule or found["bad"] < min_bad or _precision(found) < min_precision:
            break
        rules.append(rule)
    return rules


def _gain(before: Counter, after: Counter) -> float:
    """Bad documents kept, times the rise in the share of bad ones."""
    return after["bad"] * (_precision(after) - _precision(before))


def verdict(rules: list[Rule]) -> Column:
    """The first rule that a document meets, as text; null if it meets none."""
    out = F.when(F.col("n_words") < MIN_WORDS, F.lit("too few words"))
    out = out.when(fails_fixed_rules(), F.lit("repeats itself"))
    for rule in rules:
        met = rule[0].column()
        for c in rule[1:]:
            met = met & c.column()
        out = out.when(met, F.lit(" and ".join(f"{c.feature} {'>' if c.above else '<='} {c.threshold}" for c in rule)))
    return out


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, whether fixed rules reject it, the rule met and whether it is kept."""
    counts = with_text_counts(docs.select("doc_id", "text")).drop("text")
    counts = stored(counts, "text-counts")
    rules = learn_rules(labelled_cells(counts, labels))
    return counts.select(
        "*", fails_fixed_rules().alias("base_failed"), verdict(rules).isNull().alias("kept"), verdict(rules).alias("rejected_by"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns.

    Documents are stored with their counts, so that texts are counted once for learning and filtering.
    """
    counts = stored(with_text_counts(docs.select(F.struct("*").alias("row"), F.col("text"))).drop("text"), "counted-documents")
    rules = learn_rules(labelled_cells(counts.withColumn("doc_id", F.col("row.doc_id")), labels))
    return counts.where(verdict(rules).isNull()).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, with rules learned from the quality labels."""
    return judged_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
