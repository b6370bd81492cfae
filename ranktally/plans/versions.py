"""What voters changed between the versions of a ballot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import entry_slug
from ..sources.schemas import PICK_COLUMNS
from .ballots import pick_list


def _numbered(entries: Column) -> Column:
    """Each entry with its position and its occurrence: how many equal entries stand up to there."""
    return F.transform(entries, lambda entry, i: F.struct(
        entry.alias("entry"), F.size(F.filter(F.slice(entries, 1, i + 1), lambda other: other == entry)).cast("long").alias("occurrence"),
        (i + 1).cast("long").alias("position")))


def ballot_edits(ballots: DataFrame, picks: Sequence[str] = PICK_COLUMNS) -> DataFrame:
    """One row per pick that was added, dropped or moved from one version of a response to the next.

    The k-th pick of an entry in one version corresponds to the k-th in the
    other.  Repeated deliveries are one version, and a change of case or outer
    spaces is none.  A response's versions meet in one shuffle, and are compared
    as arrays of at most as many picks as the form has cells.
    """
    versions = ballots.select("response_id", "ingested_at", F.transform(pick_list(picks), entry_slug).alias("entries")) \
        .dropDuplicates(["response_id", "ingested_at"])
    by_time = Window.partitionBy("response_id").orderBy("ingested_at")
    edited = versions.withColumn("earlier", F.lag("entries").over(by_time)).where("earlier <> entries") \
        .select("response_id", "ingested_at", _numbered(F.col("earlier")).alias("before"), _numbered(F.col("entries")).alias("after"))

    def partner(pick: Column, others: str) -> Column:
        same = lambda other: (other["entry"] == pick["entry"]) & (other["occurrence"] == pick["occurrence"])
        return F.get(F.filter(others, same), F.lit(0))["position"]

    def change(pick: Column, before: Column, after: Column) -> Column:
        return F.struct(pick["entry"].alias("entry"), pick["occurrence"].alias("occurrence"), before.alias("position_before"), after.alias("position_after"))

    kept_or_added = F.transform("after", lambda pick: change(pick, partner(pick, "before"), pick["position"]))
    dropped = F.transform(F.filter("before", lambda pick: partner(pick, "after").isNull()),
                          lambda pick: change(pick, pick["position"], F.lit(None).cast("long")))
    changes = edited.select("response_id", F.col("ingested_at").alias("edited_at"), F.explode(F.concat(kept_or_added, dropped)).alias("c")) \
        .select("response_id", "edited_at", "c.*").where(~F.col("position_before").eqNullSafe(F.col("position_after")))
    kind = F.when(F.col("position_before").isNull(), "added").when(F.col("position_after").isNull(), "dropped").otherwise("moved")
    return changes.select("response_id", "edited_at", "entry", "occurrence", kind.alias("change"), "position_before", "position_after")
