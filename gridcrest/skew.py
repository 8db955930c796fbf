"""Heavy-hitter summaries for detecting key skew, small enough to store with a table and check before every join."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

# A key is hot if it may account for more than this fraction of all rows.
HOT_KEY_FRACTION = 0.001

MAX_COUNTERS = round(2 / HOT_KEY_FRACTION)


@dataclass(frozen=True)
class KeySummary:
    """A Misra-Gries summary of ``n_rows`` rows: at most ``MAX_COUNTERS`` values, each with a lower bound on its count.

    Merging the summaries of two batches is as accurate as summarising both together (Agarwal et al., 2012), so a
    growing table can update its summary incrementally without rescanning old rows.
    """

    n_rows: int = 0
    counts: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, key_expr: str, weight_expr: str = "1") -> Self:
        """Summarise a string expression in one pass, weighting each row by ``weight_expr`` and ignoring null keys."""
        keyed_df = df.selectExpr(
            f"{key_expr} AS value", f"bigint({weight_expr}) AS n"
        ).dropna()
        counts_df = (
            keyed_df.groupBy("value")
            .agg(F.sum("n").alias("n"))
            .rollup("value")
            .agg(F.sum("n").alias("n"))
        )
        top_counts = dict(counts_df.orderBy(desc("n"), "value").take(MAX_COUNTERS + 2))
        return cls._trimmed(top_counts.pop(None, 0), Counter(top_counts))

    @classmethod
    def _trimmed(cls, n_rows: int, counts: Counter) -> Self:
        ranked = counts.most_common()
        cutoff = ranked[MAX_COUNTERS][1] if len(ranked) > MAX_COUNTERS else 0
        return cls(
            n_rows, {value: count - cutoff for value, count in ranked if count > cutoff}
        )

    def __add__(self, other: Self) -> Self:
        return self._trimmed(
            self.n_rows + other.n_rows, Counter(self.counts) + Counter(other.counts)
        )

    def hot_values(self) -> list[str]:
        """Return every value with more than ``HOT_KEY_FRACTION`` of the rows, and none with less than half of that."""
        undercount = (self.n_rows - sum(self.counts.values())) / (MAX_COUNTERS + 1)
        return sorted(
            value
            for value, count in self.counts.items()
            if count + undercount > HOT_KEY_FRACTION * self.n_rows
        )


# Evaluated lazily: a join needs the summary only if it has to shuffle.
Summarizer = Callable[[], KeySummary]
