"""Days and what belongs to them, side by side in the same tasks.

A table of days that is grouped, joined with validity intervals, joined with attributes and
stored by date is usually shuffled for each of these. Dealt by span, it is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.temporal import first_covered_day

#: Days in a span. Longer ones need fewer copies of a key's attributes, shorter ones split a key with very many rows further.
SPAN_DAYS = 16
#: Spans that fill all tasks: those of a calendar of fourteen months.
SPANS = 27
#: Days that a task sorts with all their columns; at some 600 bytes a day they take about 300 MB.
TASK_DAYS = 500_000
#: The columns that tell a row's task and span.
DEALT = ["_part", "_span"]


def span_number(day: Column) -> Column:
    return F.floor(F.unix_date(day) / SPAN_DAYS)


@dataclass(frozen=True)
class Spans:
    """Deals rows by their span and key to ``parts`` tasks; a task has few dates and a share of their keys.

    Tables can be joined if the same object dealt them.
    """

    key: str
    parts: int

    @classmethod
    def of(cls, days: DataFrame, key: str, day: str) -> Spans:
        """For as many tasks as the session's shuffle partitions, or more if one would get over ``TASK_DAYS`` rows.

        Counts the rows of each span first, which reads the dates and shuffles a few sums.
        """
        sizes = days.groupBy(span_number(F.col(day)).alias("_span")).count()
        largest, spans = sizes.agg(F.coalesce(F.max("count"), F.lit(0)), F.count(F.lit(1))).first()
        needed = -(-largest // TASK_DAYS) * max(SPANS, spans)
        return cls(key, max(needed, int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def _deal(self, df: DataFrame) -> DataFrame:
        pieces = max(1, self.parts // SPANS)
        part = F.pmod(F.col("_span") * pieces + F.pmod(F.xxhash64(self.key), F.lit(pieces)), F.lit(self.parts))
        return df.withColumn("_part", part.cast("int")).repartitionById(self.parts, F.col("_part"))

    def deal_days(self, df: DataFrame, day: str) -> DataFrame:
        """Rows of single days with the ``DEALT`` columns."""
        return self._deal(df.withColumn("_span", span_number(F.col(day))))

    def join_versions(self, days: DataFrame, versions: DataFrame, day: str, valid_from: str, valid_to: str) -> DataFrame:
        """Dealt days with every version of their key valid at their midnight, or NULLs (left join)."""
        first, last = first_covered_day(F.col(valid_from)), F.to_date(valid_to)
        covered = F.when(first <= last, F.sequence(span_number(first), span_number(last)))
        dealt = self._deal(versions.withColumn("_span", F.explode(covered)))
        at = days[day].cast("timestamp_ntz")
        same = [days[c] == dealt[c] for c in [*DEALT, self.key]]
        joined = days.join(dealt, [*same, dealt[valid_from] <= at, at <= dealt[valid_to]], "left")
        return joined.select(*[days[c] for c in days.columns], *[dealt[c] for c in versions.columns if c != self.key])

    def join_attributes(self, days: DataFrame, attributes: DataFrame, seen: DataFrame, day: str) -> DataFrame:
        """Dealt days with every attribute row of their key, or NULLs (left join).

        ``seen`` has the keys and dates of all days, from wherever they are read at the least
        cost: attributes go only to the spans in which their key has days.
        """
        spans = seen.select(self.key, span_number(F.col(day)).alias("_span")).distinct()
        return days.join(self._deal(spans.join(attributes, self.key)), [*DEALT, self.key], "left")
