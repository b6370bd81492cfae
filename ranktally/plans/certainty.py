"""How certain ranks are: the range they would fall in if other voters of the same community had voted.

The poll is held again many times, each time with ballots drawn at random from
those that came in.  Every ballot is drawn as often as a Poisson number with
mean 1 says, which for many ballots comes to the same as drawing with
replacement.  The number follows from the response and the repeat alone, so all
repeats are counted in one pass, picks of a ballot are drawn together wherever
they are, and every run gives the same ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import dense_ranks_in_place
from ..session import materialize, ship_package
from .leaderboard import ALBUM_KEY

REPEATS = 200
#: Votes of one album that a task sums up; those of favourite albums are dealt to several.
VOTES_A_TASK = 1 << 20
#: So few that their random numbers stay in the processor's cache.
RESPONSES_AT_ONCE = 256

_CUMULATIVE = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
#: The number drawn for each value of the leading 16 bits; UNSURE where the other bits decide.
UNSURE = 255
_BY_LEADING_BITS = np.searchsorted(_CUMULATIVE, np.arange(1 << 16) / 65536, side="right").astype(np.uint8)
_BY_LEADING_BITS[_BY_LEADING_BITS != np.searchsorted(_CUMULATIVE, np.arange(1, (1 << 16) + 1) / 65536, side="right")] = UNSURE


def drawn(responses: np.ndarray, repeats: int) -> np.ndarray:
    """How often each response is drawn in each repeat: (response, repeat)."""
    found = np.empty((len(responses), repeats), np.uint8)
    for start in range(0, len(responses), RESPONSES_AT_ONCE):
        some = slice(start, start + RESPONSES_AT_ONCE)
        x = responses[some].astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, repeats + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            x ^= x >> np.uint64(shift)
            x *= np.uint64(factor)
        counts = _BY_LEADING_BITS[x >> np.uint64(48)]
        unsure = counts == UNSURE
        counts[unsure] = np.searchsorted(_CUMULATIVE, (x[unsure] >> np.uint64(11)) * 2.0**-53, side="right")
        found[some] = counts
    return found


def repeated_totals(votes: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """(album_no, repeat, units): the score units of each album in each repeat; ``votes`` has (album_no, part, response_id, units)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            albums = batch.column("album_no").to_numpy()
            heads = np.flatnonzero(np.diff(albums, prepend=albums[0] - 1))
            units = drawn(batch.column("response_id").to_numpy(), repeats) * batch.column("units").to_numpy()[:, None]
            sums = np.add.reduceat(units, heads, axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(albums[heads]), pa.ListArray.from_arrays(pa.array(np.arange(len(heads) + 1, dtype=np.int32) * repeats), pa.array(sums.ravel()))],
                names=["album_no", "units"])

    ship_package(votes.sparkSession)
    together = votes.repartition("album_no", "part").sortWithinPartitions("album_no")
    return together.mapInArrow(run, "album_no long, units array<long>").select("album_no", F.posexplode("units").alias("repeat", "units")) \
        .groupBy("album_no", "repeat").agg(F.sum("units").alias("units"))


def rank_ranges(votes: DataFrame, albums: DataFrame, stats: DataFrame, low: float = 0.05, high: float = 0.95, repeats: int = REPEATS) -> DataFrame:
    """Each leaderboard row with the ``low`` and ``high`` quantile of its rank over the repeats.

    An album row without drawn votes has total 0 and ranks last in that repeat.
    """
    numbered = materialize(stats.select(*ALBUM_KEY, "nb_votes", "rank").withColumn("album_no", F.monotonically_increasing_id()))
    by_spelling = materialize(albums.select("entry", *ALBUM_KEY).join(numbered, list(ALBUM_KEY)).select("entry", "album_no", "nb_votes"))
    parts = F.ceil(F.col("nb_votes") / VOTES_A_TASK)
    dealt = votes.select("entry", "response_id", F.col("_units").alias("units")).join(by_spelling, "entry") \
        .select("album_no", F.pmod(F.xxhash64("response_id"), parts).alias("part"), "response_id", "units")
    totals = materialize(repeated_totals(dealt, repeats))
    spread = dense_ranks_in_place(totals, "units", "r", ["repeat"]).groupBy("album_no").agg(F.sort_array(F.collect_list("r")).alias("ranks"))
    at = lambda share: F.col("ranks")[max(0, math.ceil(share * repeats) - 1)]
    return numbered.join(spread, "album_no").select(*ALBUM_KEY, "nb_votes", "rank", at(low).alias("rank_low"), at(high).alias("rank_high"))
