"""Quality rules that people can read: a decision list learned from labelled text statistics.

Each text is described by a few counts and shares. Rules are conjunctions of thresholds on them, for
example "symbols a word above 0.4 and words above 60: drop". They are learned one after the other
(sequential covering): a rule is grown condition by condition on one part of the labelled texts and cut
back on the other part, then the texts that it covers are set aside and the next rule is learned from the
rest. The list ends as an ordered Spark expression, ``when(rule 1) ... when(rule n) ... otherwise``.

Statistics, learning and scoring are DataFrame expressions. Only counts by statistic and threshold reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.llm.frames import holdout, read_documents, stored

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Labelled texts that the rules are learned from at most.
SAMPLE = 100_000
#: Thresholds tried for each statistic.
CUTS = 48
#: Conditions of a rule, rules of a list, and texts that a rule must cover in the growing part.
CONDITIONS, RULES, LEAST = 4, 12, 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _among(text: Column, characters: str) -> Column:
    """How many of a text's characters are among the given ASCII characters."""
    without = [F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return reduce(lambda total, size: total + (F.octet_length(text) - size), without, F.lit(0).cast("long"))


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in ``words``.

    The windows are sorted by their code, so equal ones are neighbours; the places of repeated windows,
    again in text order, each add as many words as lie before the next one.
    """
    places = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(F.array().cast("array<int>"))
    code = lambda i: F.xxhash64(*[words[i + k] for k in range(window)])
    coded = F.sort_array(F.transform(places, lambda i: F.struct(code(i).alias("code"), i.alias("place"))))

    def covered(runs: Column) -> Column:
        last = F.size(runs) - 1
        same = lambda x, i: ((i > 0) & (F.get(runs, i - 1)["code"] == x["code"])) | (
            (i < last) & (F.get(runs, i + 1)["code"] == x["code"])
        )
        found = F.sort_array(F.transform(F.filter(runs, same), lambda x: x["place"]))
        gaps = lambda p: F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(window)), F.lit(window)))
        return _let(found, lambda p: _total(gaps(p)))

    return _let(coded, covered)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts in ``COUNTS`` and shares of some characters for every row.

    Words are runs of anything but blanks. ``word_chars`` are their characters, ``n_dup_lines`` the lines
    with a word that equal an earlier line. Null and empty texts have zeros. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    words = F.when(bare != "", F.split(bare, f"[{BLANKS}]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = docs.select(
        "doc_id",
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        (F.char_length(text) - _among(text, BLANKS)).alias("word_chars"),
        _among(text, SYMBOLS).alias("n_symbols"),
        _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        _among(text, ".,;:!?").alias("n_marks"),
    )
    return counted.select(
        "doc_id",
        F.col("words.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"),
        "n_capitals",
        "n_marks",
    )


def _per(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def statistics() -> dict[str, Column]:
    """What rules look at, by column name, from the counts of ``document_statistics``."""
    return {
        "words": F.col("n_words").cast("double"),
        "characters_per_word": _per("word_chars", "n_words"),
        "symbols_per_word": _per("n_symbols", "n_words"),
        "repeated_share": _per("n_repeat_words", "n_words"),
        "duplicate_lines": F.col("n_dup_lines").cast("double"),
        "capitals_share": _per("n_capitals", "word_chars"),
        "marks_per_word": _per("n_marks", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    keep: bool

    def covers(self) -> Column:
        return reduce(lambda a, b: a & b, [c.holds() for c in self.conditions])

    def __str__(self) -> str:
        return f"{' and '.join(map(str, self.conditions))}: {'keep' if self.keep else 'drop'}"


@dataclass
class DecisionList:
    """The first rule that covers a text decides; ``default`` decides where none does."""

    rules: list[Rule] = field(default_factory=list)
    default: bool = True

    def verdict(self) -> Column:
        """Whether to keep a row that has the columns of ``statistics``, as one conditional expression."""
        chosen = F.lit(self.default)
        for rule in reversed(self.rules):
            chosen = F.when(rule.covers(), F.lit(rule.keep)).otherwise(chosen)
        return chosen

    def __str__(self) -> str:
        return "\n".join([*map(str, self.rules), f"else: {'keep' if self.default else 'drop'}"])


def _gain(hits: int, misses: int, all_hits: int, all_misses: int) -> float:
    """Information that a condition adds about the texts a rule is after."""
    if not hits:
        return 0.0
    return hits * (math.log2(hits / (hits + misses)) - math.log2(all_hits / (all_hits + all_misses)))


class _Learner:
    """Counts over a stored table of labelled statistics: ``keep``, ``growing`` and a value for each statistic."""

    def __init__(self, rows: DataFrame, names: list[str]):
        self.rows, self.names = rows, names
        shares = [i / CUTS for i in range(1, CUTS)]
        found = rows.agg(*[F.percentile_approx(n, shares, 10_000).alias(n) for n in names]).first()
        self.cuts = {n: sorted(set(found[n] or [])) for n in names}

    def best(self, scope: DataFrame, keep: bool) -> tuple[Condition | None, int, int]:
        """The condition that tells most about ``keep`` within ``scope``, and what it covers."""
        def place(name: str) -> Column:
            passed = F.filter(F.array(*map(F.lit, self.cuts[name])), lambda cut: F.col(name) > cut)
            return F.struct(F.lit(name).alias("name"), F.size(passed).alias("bin"))

        bins = F.explode(F.array(*map(place, self.names)))
        hit = F.sum((F.col("keep") == keep).cast("long"))
        counted = scope.select("keep", bins.alias("at")).groupBy("at.name", "at.bin").agg(hit.alias("hits"), F.count("*").alias("n"))
        table: dict[str, dict[int, tuple[int, int]]] = {n: {} for n in self.names}
        for row in counted.collect():
            table[row.name][row.bin] = (row.hits, row.n - row.hits)
        all_hits, all_misses = (sum(v[k] for v in table[self.names[0]].values()) for k in (0, 1))
        top, choice = 0.0, (None, all_hits, all_misses)
        for name in self.names:
            below = [0, 0]
            for place, cut in enumerate(self.cuts[name]):
                below = [b + x for b, x in zip(below, table[name].get(place, (0, 0)))]
                for above in (True, False):
                    hits, misses = (all_hits - below[0], all_misses - below[1]) if above else below
                    gain = _gain(hits, misses, all_hits, all_misses)
                    if hits + misses >= LEAST and gain > top + 1e-9:
                        top, choice = gain, (Condition(name, above, float(cut)), hits, misses)
        return choice

    def rule(self, left: DataFrame, keep: bool) -> Rule | None:
        """Grows a rule for ``keep`` on the growing part of ``left`` and cuts it back on the other part."""
        scope, grown = left.where("growing"), []
        while len(grown) < CONDITIONS:
            condition, hits, misses = self.best(scope, keep)
            if condition is None:
                break
            grown = [c for c in grown if (c.statistic, c.above) != (condition.statistic, condition.above)] + [condition]
            scope = scope.where(condition.holds())
            if not misses:
                break
        if not grown:
            return None
        right = F.col("keep") == keep
        sums, so_far = [], F.lit(True)
        for condition in grown:
            so_far = so_far & condition.holds()
            sums += [F.sum((so_far & right).cast("long")), F.sum((so_far & ~right).cast("long"))]
        row = left.where("not growing").agg(*sums).first()
        worth = [((row[2 * i] or 0) - (row[2 * i + 1] or 0)) / max((row[2 * i] or 0) + (row[2 * i + 1] or 0), 1) for i in range(len(grown))]
        size = worth.index(max(worth)) + 1
        return Rule(tuple(grown[:size]), keep) if worth[size - 1] > 0 else None


def learn_rules(measured: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DecisionList:
    """Learns from about ``most`` labelled rows of ``measured`` (a stored ``document_statistics``).

    ``labels`` holds ``doc_id`` and ``keep``. Rows without id or label are left out; an id with several
    labels is kept if any says so. Without labels the list keeps everything.
    """
    known = labels.select("doc_id", "keep").dropna().groupBy("doc_id").agg(F.max("keep").alias("keep"))
    share = min(1.0, most / max(known.count(), 1))
    draw = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30)) / (1 << 30)
    values = statistics()
    rows = (
        measured.join(known.where(draw("drawn") < share), "doc_id")
        .select("keep", (draw("part") < 2 / 3).alias("growing"), *[c.alias(n) for n, c in values.items()])
        .repartition(8)
    )
    rows = stored(rows, "labelled_statistics")
    learner, left, rules = _Learner(rows, list(values)), rows, []
    while True:
        counts = {r.keep: r["count"] for r in left.groupBy("keep").count().collect()}
        default = counts.get(True, 0) >= counts.get(False, 0)
        if len(rules) == RULES or len(counts) < 2:
            break
        rule = learner.rule(left, keep=not default)
        if rule is None:
            break
        rules.append(rule)
        left = left.where(~rule.covers())
    return DecisionList(rules, default)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of all documents, the two fixed limits and the verdict of rules learned from the quality labels.

    Documents of fewer than 50 words, or with over half of their words in repeated windows, are never kept.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~holdout(F.col("doc_id"), 5, 0))
    measured = stored(document_statistics(read_documents(spark, folder)), "document_statistics")
    rules = learn_rules(measured, labels.select("doc_id", (F.col("quality") == 1).alias("keep")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumns(statistics())
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & rules.verdict()).alias("kept"))
