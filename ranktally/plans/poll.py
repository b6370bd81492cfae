"""A poll: the three raw tables and every frame derived from them, built lazily.

Each property is a DataFrame plan.  Small tables that many plans read (the
albums by spelling, votes per spelling, album rows) are stored the first time
a plan needs them, which runs a job; everything on votes waits for an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.scoring import ScoreRule
from ..session import materialize, respread
from ..sources.schemas import POLL_SCHEMAS
from ..sources.tables import read_table
from . import ballots as B
from . import catalogue as C
from . import leaderboard as L
from . import voters as V


class Poll:
    def __init__(self, ballots: DataFrame, catalogue: DataFrame, taxonomy: DataFrame,
                 rule: ScoreRule = ScoreRule()):
        self.ballots = ballots
        self.catalogue = catalogue
        self.taxonomy = taxonomy
        self.rule = rule

    @classmethod
    def read(cls, spark: SparkSession, folder: str, rule: ScoreRule = ScoreRule()) -> "Poll":
        """The poll whose raw tables are ``<folder>/{ballots,album_catalogue,genre_families}.parquet``."""
        return cls(*(read_table(spark, folder, name, schema) for name, schema in POLL_SCHEMAS.items()), rule=rule)

    # ballots -------------------------------------------------------------
    @cached_property
    def current_whole(self) -> DataFrame:
        """Current ballots with every column, the free text included."""
        return B.current_ballots(self.ballots)

    def current_of(self, *columns: str) -> DataFrame:
        """Current ballots reduced to ``columns`` before their versions are compared.

        What isn't asked for, such as the free-text comment of up to thousands
        of characters, never enters the shuffle.  Rows sharing response_id and
        ingested_at are copies, so the pruned pick is the same version.
        """
        return B.current_ballots(self.ballots.select("response_id", "ingested_at", *columns))

    @cached_property
    def current(self) -> DataFrame:
        """Current ballots without the free text."""
        return self.current_of("submitted_at", "username", *B.PICK_COLUMNS)

    @cached_property
    def votes(self) -> DataFrame:
        """Scored votes of the current ballots."""
        return B.ballot_votes(self.current, self.rule)

    @cached_property
    def stored_current(self) -> DataFrame:
        """``current``, stored for queries that read it twice: ballots are then shuffled once."""
        return materialize(self.current)

    @cached_property
    def stored_votes(self) -> DataFrame:
        """``votes`` of the stored current ballots."""
        return B.ballot_votes(self.stored_current, self.rule)

    @property
    def user_entries(self) -> DataFrame:
        return self.votes.select(*B.VOTE_COLUMNS)

    @property
    def entries_deduplicated(self) -> DataFrame:
        return self.votes.select("entry").distinct()

    @property
    def genres_list(self) -> DataFrame:
        return self.taxonomy.select("genre", "family")

    # catalogue -----------------------------------------------------------
    @cached_property
    def catalogue_with_family(self) -> DataFrame:
        return C.catalogue_with_family(self.catalogue, self.taxonomy)

    @cached_property
    def albums(self) -> DataFrame:
        return C.albums_dedup(self.catalogue_with_family)

    @cached_property
    def stored_albums(self) -> DataFrame:
        """``albums``, stored for queries that read them several times."""
        return materialize(self.albums)

    def _stored_or(self, name: str, plan: DataFrame) -> DataFrame:
        """The stored table ``name`` if a query has made it, else ``plan``: storing pays only for what is read twice."""
        return self.__dict__.get(name, plan)

    # leaderboard ---------------------------------------------------------
    @cached_property
    def entries_full(self) -> DataFrame:
        return L.entries_full(self.votes, respread(self._stored_or("stored_albums", self.albums)))

    @cached_property
    def spelling_totals(self) -> DataFrame:
        """Votes combined per spelling, stored once for the album rows and the popularity threshold."""
        return materialize(L.spelling_totals(self._stored_or("stored_votes", self.votes)))

    @cached_property
    def album_rows(self) -> DataFrame:
        """Album statistics before ranks, stored once: they feed four ranks and three summaries."""
        totals = self._stored_or("spelling_totals", L.spelling_totals(self.votes))
        return materialize(L.album_rows(totals, self._stored_or("stored_albums", self.albums), self.rule))

    @cached_property
    def genre_stats(self) -> DataFrame:
        return L.category_stats(self.album_rows, "genre")

    @cached_property
    def family_stats(self) -> DataFrame:
        return L.category_stats(self.album_rows, "family")

    @cached_property
    def country_stats(self) -> DataFrame:
        return L.category_stats(self.album_rows, "origin")

    @cached_property
    def album_measures(self) -> DataFrame:
        return L.album_measures(self.album_rows, self.family_stats)

    @cached_property
    def album_stats(self) -> DataFrame:
        """The leaderboard with the internal rarity key, unsorted."""
        return L.album_stats_final(self.album_measures)

    @property
    def album_stats_final(self) -> DataFrame:
        return self.album_stats.select(*L.ALBUM_STATS_COLUMNS).orderBy("rank", *L.ALBUM_KEY)

    # voters --------------------------------------------------------------
    @cached_property
    def albums_by_spelling(self) -> DataFrame:
        """Spellings with their albums' measures, stored: the threshold, the ranks and the votes read them."""
        albums, _, _ = self.stored_albums, self.stored_votes, self.spelling_totals  # read again: by the album rows below, and by what uses these
        return materialize(V.albums_by_spelling(albums, self.album_measures))

    @cached_property
    def popularity_threshold(self) -> DataFrame:
        return V.popularity_threshold(self.spelling_totals, self.albums_by_spelling)

    @cached_property
    def popular_votes(self) -> DataFrame:
        return V.popular_votes(self.stored_votes, self.albums_by_spelling, self.popularity_threshold, self.rule)

    @cached_property
    def entries_final(self) -> DataFrame:
        weighed = V.with_score_weight(materialize(V.matched_votes(self.stored_votes, self.albums_by_spelling)))
        return V.with_popularity(weighed, self.popularity_threshold, self.rule).select(*V.ENTRIES_FINAL_COLUMNS)

    @cached_property
    def user_stats_by_family(self) -> DataFrame:
        return V.user_stats_by_family(self.popular_votes)

    @property
    def edgelord_ranking(self) -> DataFrame:
        return V.edgelord_ranking(self.popular_votes)

    @property
    def user_picks_ranking(self) -> DataFrame:
        return V.user_picks_ranking(self.stored_votes, self.albums_by_spelling)

    # dates ---------------------------------------------------------------
    @cached_property
    def ballot_dates(self) -> DataFrame:
        return B.ballot_dates(self.current_of("submitted_at"))

    def outputs(self) -> dict[str, DataFrame]:
        """The thirteen saved tables of a full run, by name."""
        return {
            "user_entries": self.user_entries,
            "entries_deduplicated": self.entries_deduplicated,
            "genres_list": self.genres_list,
            "albums_list_dedup": self.albums,
            "entries_full": self.entries_full.select(*L.ENTRIES_FULL_COLUMNS),
            "genre_stats": self.genre_stats,
            "family_stats": self.family_stats,
            "country_stats": self.country_stats,
            "album_stats_final": self.album_stats_final,
            "entries_final": self.entries_final,
            "user_stats": self.user_stats_by_family,
            "edgelord_ranking": self.edgelord_ranking,
            "user_picks_ranking": self.user_picks_ranking,
        }

