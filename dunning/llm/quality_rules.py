"""Quality filtering by fixed limits and a learned decision list.

Per-document statistics are Spark column expressions. From labelled
documents, sequential covering learns an ordered list of rules, each a
conjunction of thresholds on those statistics, and the list becomes one
conditional expression that Spark evaluates beside the statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window whose repetition is counted.
WINDOW = 8
#: What rules may test, each from the counted statistics.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "capital_share": "n_capitals / word_chars",
    "distinct_word_share": "n_distinct_words / n_words",
}


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text; a null text has none of anything.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (of those, the ones equal
    to an earlier one), ``n_repeat_words`` (words in 8-word windows that occur
    twice or more in the text, first ones included), ``n_capitals`` (A-Z) and
    ``n_distinct_words``. Everything happens within the row.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("_hashes", F.transform(F.array_remove(F.split(full, SPACES), ""), lambda w: F.xxhash64(w)))
    split = split.withColumn("_lines", F.filter(F.split(full, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0))
    windows = split.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - WINDOW), lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    ordered = windows.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.filter("_sorted", lambda x, k: (x["h"] == F.get("_sorted", k - 1)["h"]) | (x["h"] == F.get("_sorted", k + 1)["h"]))
    starts = ordered.withColumn("_starts", F.sort_array(F.transform(again, lambda x: x["i"]))).drop("_sorted", "_windows")
    covered = F.transform("_starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - p, F.lit(WINDOW))))
    return starts.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "word_chars": F.length(F.regexp_replace(full, SPACES, "")).cast("long"),
        "n_symbols": F.regexp_count(full, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": F.regexp_count(full, F.lit("[A-Z]")).cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_hashes")).cast("long"),
    }).drop("_hashes", "_lines", "_starts")


def base_failed() -> Column:
    """Too short, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def feature(name: str) -> Column:
    """A feature's value; 0 where there is nothing to divide by."""
    top, bottom = FEATURES[name].split(" / ")
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(0.0)


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` if ``above``, else ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        """The test as a Spark expression."""
        return feature(self.feature) >= self.threshold if self.above else feature(self.feature) < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def labelled_statistics(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Statistics of about ``most`` labelled documents, with ``bad`` and ``held``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); repeated labels are
    averaged, and ties and nulls left out. The sample is chosen by a hash of
    ``doc_id``. ``held`` marks the third on which rules are pruned.
    """
    clear = labels.groupBy(F.col("doc_id").cast("long").alias("_id")).agg(F.avg("quality").alias("q")).filter("_id is not null and q <> 0.5")
    share = min(1.0, most / max(1, clear.count()))
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 20))
    chosen = clear.filter(place < int(share * (1 << 20))).select("_id", (F.col("q") < 0.5).cast("int").alias("bad"), (place % 3 == 0).alias("held"))
    joined = docs.select(F.col("doc_id").cast("long").alias("_id"), "text").join(F.broadcast(chosen), "_id")  # bounded by ``most``
    return stored(with_statistics(joined.select("text", "bad", "held")).drop("text"), "labelled-statistics")


def learn_rules(stats: DataFrame, most_rules: int = 8, most_conditions: int = 3, precision: float = 0.95, support: int = 10, bins: int = 32) -> list[Rule]:
    """Learn an ordered list of rules, each of which finds bad documents.

    A rule grows by the condition with the best information gain, read from
    counts of good and bad documents per feature and bin. Then its last
    conditions are dropped while that doesn't lower its precision on the
    held-back part. A rule is taken if it is right for ``precision`` of the
    documents that it finds, in both parts, and finds ``support``; documents
    it finds are set aside before the next. Nothing to learn from gives no rules.
    """
    names = list(FEATURES)
    free = stats.filter(~base_failed())
    steps = [i / bins for i in range(1, bins)]
    cuts = free.agg(*[F.percentile(feature(n), steps).alias(n) for n in names], *[F.percentile(F.when(F.col("bad") == 1, feature(n)), steps).alias(f"bad_{n}") for n in names]).first()
    if not cuts[f"bad_{names[0]}"]:
        return []
    edges = {n: sorted({*cuts[n], *cuts[f"bad_{n}"]}) for n in names}

    def reached_edges(n: str) -> Column:
        value = feature(n)
        return F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges[n]]), lambda e: e <= value)).alias(n)

    binned = stored(free.select("bad", "held", *[reached_edges(n) for n in names]), "binned-statistics")

    def test(n: str, above: bool, k: int) -> Column:
        return F.col(n) >= k if above else F.col(n) < k

    def counts(rows: DataFrame) -> dict[str, dict[int, tuple[int, int]]]:
        """Per feature and bin, the bad documents and all."""
        per = rows.select("bad", F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.col(n).alias("k")) for n in names])).alias("b"))
        out: dict[str, dict[int, tuple[int, int]]] = {n: {} for n in names}
        for r in per.groupBy("b.n", "b.k").agg(F.sum("bad").alias("bad"), F.count("*").alias("n_all")).collect():  # features times bins
            out[r["n"]][r["k"]] = (r["bad"], r["n_all"])
        return out

    rules: list[Rule] = []
    left = binned
    while len(rules) < most_rules:
        parts: list[tuple[str, bool, int]] = []
        inside, reached = left.filter("not held"), None
        while len(parts) < most_conditions:
            found = counts(inside)
            bad, every = (sum(c[i] for c in found[names[0]].values()) for i in (0, 1))
            if not bad or bad == every:
                break
            best = None
            for n in names:
                for k in range(1, len(edges[n]) + 1):
                    low = [sum(c[i] for b, c in found[n].items() if b < k) for i in (0, 1)]
                    for above, p, t in ((False, *low), (True, bad - low[0], every - low[1])):
                        if p >= support:
                            gain = p * (math.log2(p / t) - math.log2(bad / every))
                            best = max(best or (0.0,), (gain, n, above, k, p / t))
            if not best or best[0] <= 0:
                break
            parts.append(best[1:4])
            reached = best[4]
            inside = inside.filter(test(*parts[-1]))
        if not parts:
            break
        held, sums, so_far = left.filter("held"), [], F.lit(True)
        for part in parts:
            so_far = so_far & test(*part)
            sums += [F.sum(F.when(so_far, F.col("bad"))), F.sum(F.when(so_far, 1))]
        tried = held.agg(*[F.coalesce(x, F.lit(0)).alias(str(i)) for i, x in enumerate(sums)]).first()
        rate = [tried[2 * i] / tried[2 * i + 1] if tried[2 * i + 1] else 0.0 for i in range(len(parts))]
        size = len(parts)
        while size > 1 and rate[size - 2] >= rate[size - 1]:
            size -= 1
        if rate[size - 1] < precision or (size == len(parts) and reached < precision):
            break
        rules.append(tuple(Condition(n, above, edges[n][k - 1]) for n, above, k in parts[:size]))
        taken = F.lit(True)
        for part in parts[:size]:
            taken = taken & test(*part)
        left = left.filter(~taken)
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The place of the first rule that finds a document, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        whole = F.lit(True)
        for condition in rules[k - 1]:
            whole = whole & condition.column()
        out = F.when(whole, F.lit(k)).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the learned rule that rejects a document, or null. A null or
    empty text fails the base limits. Each text is read once, in its row;
    only the labelled sample is read before. Columns of ``docs`` that bear a
    statistic's name are replaced.
    """
    rules = learn_rules(labelled_statistics(docs, labels))
    judged = with_statistics(docs).withColumn("base_failed", base_failed()).withColumn("rule", first_rule(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that `judge` keeps, as they are."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "text")
    # The row number ties the filter to this place. Pushed below the statistics, it would compute them anew for every use.
    judged = judge(whole, labels).select("_row", "kept", F.monotonically_increasing_id().alias("_no"))
    return judged.filter(F.col("kept") & (F.col("_no") >= 0)).select("_row.*")
