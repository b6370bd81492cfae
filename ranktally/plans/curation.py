"""Saved votes and leaderboard, brought up to date when curators have filed more spellings.

A pass of curation names the albums of some hundred spellings among millions.
The saved votes lie in buckets by spelling, and a refresh reads and writes only
the buckets of spellings whose album changed; within them, only the votes for
these spellings get new attributes.  The leaderboard is built from totals per
spelling, which no curator can change, so no vote is read for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import ScoreRule
from ..session import materialize
from ..sources.outputs import OutputStore
from ..streaming.batchlog import BatchLog
from . import leaderboard as L
from .poll import Poll

BUCKETS = 256
ATTRIBUTES = ("album", "genre", "origin", "family")


def _bucket(entry: Column) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(BUCKETS)).cast("int")


class CuratedOutputs:
    """``entries_full`` and ``album_stats_final`` as saved under ``root``, with what a refresh needs beside them."""

    def __init__(self, spark: SparkSession, root: str, rule: ScoreRule = ScoreRule()):
        self.store = OutputStore(spark, root)
        self.votes = BatchLog(spark, f"{self.store.root}/votes")
        self.rule = rule

    def entries_full(self) -> DataFrame:
        """The saved votes with their albums' attributes."""
        return self.votes.newest("entries_full", "bucket").select(*L.ENTRIES_FULL_COLUMNS)

    def album_stats_final(self) -> DataFrame:
        """The saved leaderboard."""
        return self.store.read("album_stats_final")

    def _write_votes(self, votes: DataFrame) -> None:
        dealt = votes.select(*L.ENTRIES_FULL_COLUMNS, _bucket(F.col("entry")).alias("bucket"))
        # One file a bucket, or several where a favourite album makes it large.
        self.votes.write(max(self.votes.batches(), default=-1) + 1, {"entries_full": dealt.hint("rebalance", "bucket")}, by="bucket")

    def _write_leaderboard(self, albums: DataFrame) -> None:
        rows = materialize(L.album_rows(self.store.read("spelling_totals"), albums, self.rule))
        stats = L.album_stats_final(L.album_measures(rows, L.category_stats(rows, "family")))
        self.store.write("album_stats_final", stats.select(*L.ALBUM_STATS_COLUMNS))

    def save(self, poll: Poll) -> None:
        """Save both outputs of ``poll`` whole."""
        self.store.write("spelling_totals", L.spelling_totals(poll.votes))
        self._write_votes(L.entries_full(poll.votes, poll.stored_albums))
        self._write_leaderboard(poll.stored_albums)
        self.store.write("albums_list_dedup", poll.stored_albums)

    def changed_spellings(self, albums: DataFrame) -> DataFrame:
        """(entry, now): spellings whose album attributes differ from the saved ones; ``now`` is null for those no longer filed."""
        def attributes(df: DataFrame, name: str) -> DataFrame:
            return df.where("entry is not null").select("entry", F.struct(*ATTRIBUTES).alias(name))
        both = attributes(albums, "now").join(attributes(self.store.read("albums_list_dedup"), "then"), "entry", "full")
        return both.where(~F.col("now").eqNullSafe(F.col("then"))).select("entry", "now")

    def refresh(self, albums: DataFrame) -> bool:
        """Bring both outputs to the catalogue ``albums`` (a row per spelling); False if nothing had changed.

        The saved catalogue is replaced last, so a refresh that broke off
        finds the same changes when it is run again, and ends with the same
        outputs.
        """
        albums = materialize(albums)
        changed = materialize(self.changed_spellings(albums).withColumn("changed", F.lit(True)))
        if changed.isEmpty():
            return False
        touched = [row[0] for row in changed.select(_bucket(F.col("entry"))).distinct().collect()]  # at most BUCKETS numbers
        votes = self.votes.newest("entries_full", "bucket", touched)
        if votes is not None:
            joined = votes.join(changed, "entry", "left")
            self._write_votes(joined.select(*[
                F.when(F.col("changed"), F.col(f"now.{c}")).otherwise(F.col(c)).alias(c) if c in ATTRIBUTES else F.col(c)
                for c in L.ENTRIES_FULL_COLUMNS]))
        self._write_leaderboard(albums)
        self.store.write("albums_list_dedup", albums)
        return True

    def refresh_and_compare(self, albums: DataFrame) -> DataFrame:
        """Refresh, and return each album row's votes and rank before and after; null where a leaderboard lacks the row."""
        def standing(when: str) -> DataFrame:
            return self.album_stats_final().select(*L.ALBUM_KEY, F.col("nb_votes").alias(f"nb_votes_{when}"), F.col("rank").alias(f"rank_{when}"))
        before = standing("before")  # the files of this version stay
        self.refresh(albums)
        return before.join(standing("after"), list(L.ALBUM_KEY), "full") \
            .select(*L.ALBUM_KEY, "nb_votes_before", "rank_before", "nb_votes_after", "rank_after")
