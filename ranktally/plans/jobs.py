"""The poll's four jobs and the full run, reading and writing named outputs.

Each job reads its inputs by name from an :class:`OutputStore` when an earlier
job has saved them (or computes them from the raw tables), computes its
tables, and commits each one atomically.  ``full_run`` chains the four jobs,
records each finished stage, and on restart resumes the unfinished run from
the first stage not recorded, so a stop at any point ends, after a restart,
with the same outputs as an uninterrupted run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import ScoreRule
from ..session import materialize
from ..sources.outputs import OutputStore
from . import ballots as B
from . import leaderboard as L
from . import voters as V
from .poll import Poll

STAGES = ("process_entries", "process_albums", "album_stats", "user_stats")
#: What a full run saves.
OUTPUTS = ("user_entries", "entries_deduplicated", "genres_list", "albums_list_dedup",
           "entries_full", "genre_stats", "family_stats", "country_stats", "album_stats_final",
           "entries_final", "user_stats", "edgelord_ranking", "user_picks_ranking")


def _save(store: OutputStore, outputs: dict[str, DataFrame]) -> None:
    for name, df in outputs.items():
        store.write(name, df)


def process_entries(poll: Poll, store: OutputStore) -> DataFrame:
    """Form responses to scored votes, the spelling worklist and a copy of the taxonomy."""
    _save(store, {"user_entries": poll.user_entries})
    votes = store.read("user_entries")  # the spellings are taken from the saved votes, so ballots are shuffled once
    _save(store, {"entries_deduplicated": votes.select("entry").distinct(), "genres_list": poll.genres_list})
    return votes


def process_albums(poll: Poll, store: OutputStore) -> DataFrame:
    """The catalogue joined to the taxonomy, one album row per spelling."""
    _save(store, {"albums_list_dedup": poll.albums})
    return store.read("albums_list_dedup")


def _input(store: OutputStore, name: str, poll: Poll, plan: str | None = None) -> DataFrame:
    """The saved output ``name``, or else the poll's own frame of that name (or ``plan``), which is only then computed."""
    return store.read(name) if store.saved(name) else getattr(poll, plan or name)


def _scored(entries: DataFrame, rule: ScoreRule) -> DataFrame:
    """Saved votes with their exact score units restored."""
    return entries.withColumn("_units", rule.score_units(F.col("position"), F.col("top_size")))


def album_stats(poll: Poll, store: OutputStore) -> DataFrame:
    """Votes matched to albums, the leaderboard and its three category summaries."""
    votes = _scored(_input(store, "user_entries", poll, "stored_votes"), poll.rule)
    albums = _input(store, "albums_list_dedup", poll, "stored_albums")
    rows = materialize(L.album_rows(L.spelling_totals(votes), albums, poll.rule))
    genre, family, country = (L.category_stats(rows, c) for c in ("genre", "family", "origin"))
    stats = L.album_stats_final(L.album_measures(rows, family))
    _save(store, {
        "entries_full": L.entries_full(votes, albums).select(*L.ENTRIES_FULL_COLUMNS),
        "genre_stats": genre, "family_stats": family, "country_stats": country,
        "album_stats_final": stats.select(*L.ALBUM_STATS_COLUMNS).orderBy("rank", *L.ALBUM_KEY),
    })
    return store.read("album_stats_final")


def with_rarity_key(stats: DataFrame) -> DataFrame:
    """Saved leaderboard rows with the exact rarity order key restored.

    A family's votes in the family summary are the sum of its leaderboard
    rows' votes, so the key is rebuilt from the leaderboard alone.
    """
    fam = stats.groupBy(F.col("family").alias("_f")).agg(F.sum("nb_votes").alias("_fv"))
    joined = stats.join(fam, stats["family"] == fam["_f"], "left")
    return joined.select(*stats.columns, (F.col("nb_votes") * F.col("_fv")).alias("_rarity_key"))


def user_stats(poll: Poll, store: OutputStore) -> DataFrame:
    """Votes enriched with album statistics, then voter profiles and rankings."""
    votes = _input(store, "user_entries", poll, "stored_votes")
    albums = _input(store, "albums_list_dedup", poll, "stored_albums")
    stats = with_rarity_key(_input(store, "album_stats_final", poll))
    by_spelling = materialize(V.with_rarity_rank(materialize(V.albums_by_spelling(albums, stats))))
    counts = votes.groupBy("entry").agg(F.count(F.lit(1)).alias("_n"))
    # Votes meet their albums once, for all that is saved.
    matched = materialize(V.matched_votes(votes, by_spelling, carry=["rarity_rank"]))
    weighed = V.with_popularity(V.with_score_weight(matched), V.popularity_threshold(counts, by_spelling), poll.rule)
    _save(store, {"entries_final": weighed.select(*V.ENTRIES_FINAL_COLUMNS)})
    final = store.read("entries_final")
    _save(store, {
        "user_stats": V.user_stats_by_family(final),
        "edgelord_ranking": V.edgelord_ranking(final),
        "user_picks_ranking": matched.select("response_id", "username", "position", "rarity_rank"),
    })
    return store.read("user_stats")


JOBS = {"process_entries": process_entries, "process_albums": process_albums,
        "album_stats": album_stats, "user_stats": user_stats}


def input_fingerprint(poll: Poll) -> str:
    """Stands for the rows of the three raw tables: their numbers and order-free sums of their hashes."""
    parts = []
    for df in (poll.ballots, poll.catalogue, poll.taxonomy):
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        parts += [str(row[0]), str(row[1])]
    return hashlib.sha256("/".join(parts).encode()).hexdigest()[:16]


def full_run(poll: Poll, store: OutputStore, resume: bool = True, stop_after: str | None = None) -> DataFrame:
    """Run the four jobs in order; resume an unfinished run from its first unrecorded stage.

    A run is resumed only over the rows it started with; else a new one starts.
    ``stop_after`` ends the run early after the named stage, leaving it open
    for a later resume (used to exercise restarts).
    """
    inputs = input_fingerprint(poll)
    run_id = (store.open_run(inputs) if resume else None) or store.start_run(inputs)
    for stage in STAGES:
        if store.stage_done(run_id, stage):
            continue
        JOBS[stage](poll, store)
        store.mark_stage(run_id, stage)
        if stage == stop_after:
            return store.read("album_stats_final") if store.saved("album_stats_final") else poll.album_stats_final
    store.mark_stage(run_id, "complete")
    return store.read("album_stats_final").orderBy("rank", *L.ALBUM_KEY)


def ingest(poll: Poll, store: OutputStore) -> DataFrame:
    """Land current ballots: usable ones as ``ballots_clean``, the rest in ``ballots_quarantine`` with a reason."""
    clean, quarantine = B.ingest_split(poll.current_whole)
    _save(store, {"ballots_clean": clean, "ballots_quarantine": quarantine})
    return store.read("ballots_clean") if store.saved("ballots_clean") else clean

