"""The poll's leaderboard written as a declarative step configuration.

It shows the step runner doing a real job: current ballots and votes come
from registered user functions, the catalogue is joined and deduplicated,
and the album statistics, ranks and family shares are generic steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import ScoreRule
from ..operators.shares import share_of_total
from ..operators.udf import register
from . import ballots as B
from .user_functions import SPELLING_WORDS_SCHEMA


@register("current_ballots")
def _current(df: DataFrame) -> DataFrame:
    return B.current_ballots(df)


@register("ballot_votes")
def _votes(df: DataFrame) -> DataFrame:
    return B.ballot_votes(df, ScoreRule()).select(*B.VOTE_COLUMNS, F.col("_units").alias("units"))


@register("score_totals")
def _totals(df: DataFrame) -> DataFrame:
    """Exact totals from summed score units, so that equal totals tie in the ranks."""
    total = ScoreRule().total_from_units(F.col("total_units"))
    return df.select(*[c for c in df.columns if c != "total_units"], total.alias("total_score"),
                     (total / F.col("nb_votes")).alias("avg_score"))


@register("vote_weight")
def _vote_weight(df: DataFrame) -> DataFrame:
    return share_of_total(df, "nb_votes", "vote_weight")


def leaderboard_config(tables: dict) -> dict:
    """Steps from raw tables to a ranked album leaderboard and a family summary."""
    return {
        "Tables": tables,
        "Steps": [
            {"Step": "KeepCurrent", "type": "apply_func_on_df", "input": "ballots", "output": "current",
             "params": {"func_name": "current_ballots"}},
            {"Step": "ScoreVotes", "type": "apply_func_on_df", "input": "current", "output": "user_entries",
             "params": {"func_name": "ballot_votes"}},
            {"Step": "AddFamilies", "type": "merge_fields", "input": "album_catalogue",
             "right_input": "genre_families", "output": "albums_full",
             "params": {"how": "inner", "left_key": "genre", "null_keys_match": False}},
            {"Step": "OnePerSpelling", "type": "deduplicate", "input": "albums_full", "output": "albums",
             "params": {"by": ["entry"], "order_by": ["row_id", "family"]}},
            {"Step": "MatchAlbums", "type": "merge_fields", "input": "user_entries", "right_input": "albums",
             "output": "entries_full",
             "params": {"how": "left", "left_key": "entry", "null_keys_match": False,
                        "right_fields": ["album", "genre", "origin", "family"]}},
            {"Step": "AlbumStats", "type": "group_compute", "input": "entries_full", "output": "album_stats",
             "params": {"group_by": ["album", "family", "genre", "origin"],
                        "map": {"position": ["mean", "min", "max"], "units": ["sum"], "score": ["count", "min", "max"]}}},
            {"Step": "Flatten", "type": "rename_columns", "input": "album_stats", "output": "album_named",
             "params": {"flatten_columns": True, "column_map": {
                 "units|sum": "total_units", "score|count": "nb_votes",
                 "score|max": "highest_score", "score|min": "lowest_score", "position|mean": "avg_position",
                 "position|min": "best_position", "position|max": "worst_position"}}},
            {"Step": "ExactTotals", "type": "apply_func_on_df", "input": "album_named", "output": "album_flat",
             "params": {"func_name": "score_totals"}},
            {"Step": "Rank", "type": "group_rank", "input": "album_flat", "output": "album_ranked",
             "params": {"rank_by": "total_score", "name": "rank"}},
            {"Step": "FamilyRank", "type": "group_rank", "input": "album_ranked", "output": "album_ranked2",
             "params": {"rank_by": "total_score", "name": "family_rank", "group_by": "family"}},
            {"Step": "FamilyStats", "type": "group_compute", "input": "album_flat", "output": "family_raw",
             "params": {"group_by": "family", "map": {"total_score": ["sum"], "nb_votes": ["sum"]}}},
            {"Step": "FamilyFlat", "type": "rename_columns", "input": "family_raw", "output": "family_flat",
             "params": {"flatten_columns": True,
                        "column_map": {"total_score|sum": "total_score", "nb_votes|sum": "nb_votes"}}},
            {"Step": "FamilyWeight", "type": "apply_func_on_df", "input": "family_flat", "output": "family_stats",
             "params": {"func_name": "vote_weight"}},
            {"Step": "Order", "type": "sort_values", "input": "album_ranked2", "output": "leaderboard",
             "params": {"sort_by": ["rank"], "stable_keys": ["album", "family", "genre", "origin"]}},
        ],
    }


def hidden_gems_config(leaderboard: DataFrame, threshold: Column, average_score: float) -> dict:
    """Steps from the leaderboard to the albums that few but fond voters list, saved for readers.

    Kept are albums below the popularity ``threshold`` whose picks score more
    than ``average_score`` on average.
    """
    names = {"album": "title", "genre": "style", "family": "scene", "origin": "country", "total_score": "points",
             "nb_votes": "votes", "avg_score": "points_per_vote", "best_position": "best_place"}
    return {
        "Tables": {"leaderboard": leaderboard},
        "Steps": [
            {"Step": "SmallButLoved", "type": "filter", "input": "leaderboard", "output": "loved",
             "params": {"filter_map": [
                 {"left": "total_score", "op": "<", "right": threshold},
                 {"left": "total_score", "op": ">", "right": {"column": "nb_votes", "times": average_score}}]}},
            {"Step": "ReaderNames", "type": "rename_columns", "input": "loved", "output": "named",
             "params": {"column_map": names, "dropcolumns": True}},
            {"Step": "ReaderOrder", "type": "reindex", "input": "named", "output": "hidden_gems", "save": True,
             "params": {"columns": list(names.values())}},
        ],
    }


def origin_sheet_config(leaderboard: DataFrame, families: list[str]) -> dict:
    """Steps from the leaderboard to a sheet of countries: per family its albums, their votes and the best album's."""
    return {
        "Tables": {"leaderboard": leaderboard},
        "Steps": [
            {"Step": "PerFamily", "type": "group_compute", "input": "leaderboard", "output": "sheet",
             "params": {"group_by": ["origin", "family"], "map": {"album": ["count"], "nb_votes": ["sum", "max"]},
                        "unstack": "family", "unstack_values": {"family": families}, "separator": ":"}},
            {"Step": "Country", "type": "rename_columns", "input": "sheet", "output": "origin_sheet",
             "params": {"column_map": {"origin": "country"}}},
        ],
    }


def word_votes_config(spellings: DataFrame) -> dict:
    """Steps from votes per spelling to votes per word, in which a misspelt name stands out beside the right one."""
    return {
        "Tables": {"spellings": spellings},
        "Steps": [
            {"Step": "OnlyWords", "type": "apply_func_on_columns", "input": "spellings", "output": "plain",
             "params": {"func_name": "without_signs", "columns": ["entry"]}},
            {"Step": "Split", "type": "apply_func_on_axis", "input": "plain", "output": "words",
             "params": {"func_name": "spelling_words", "schema": SPELLING_WORDS_SCHEMA}},
            {"Step": "Total", "type": "group_compute", "input": "words", "output": "totals",
             "params": {"group_by": "word", "map": {"nb_votes": ["count", "sum"]}}},
            {"Step": "Names", "type": "rename_columns", "input": "totals", "output": "word_votes",
             "params": {"column_map": {"nb_votes|count": "spellings", "nb_votes|sum": "votes"}}},
        ],
    }
