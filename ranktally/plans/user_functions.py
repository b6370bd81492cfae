"""User functions registered for the poll, usable by name from declarative steps.

``ballot_shape`` is a row function: for each form response it reports how
many pick cells are filled, how many are blank, how many repeat an earlier
pick after normalisation, and the longest pick.  It runs on Arrow batches
with a declared output schema.  ``spelling_words`` is one that returns
several rows per row, ``without_signs`` a column function, and
``voter_share`` a table function.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import value_ranks
from ..operators.shares import share_within
from ..operators.udf import apply_row_function, register
from ..sources.schemas import PICK_COLUMNS

BALLOT_SHAPE_SCHEMA = ("response_id long, filled int, blank int, repeated int, longest int")


@register("ballot_shape")
def ballot_shape(batch: pd.DataFrame) -> pd.DataFrame:
    picks = batch[list(PICK_COLUMNS)]
    filled = picks.notna().sum(axis=1)
    blank = picks.apply(lambda col: col.notna() & col.fillna("x").str.strip(" ").eq("")).sum(axis=1)
    slugs = [picks[c].str.lower().str.strip(" ") for c in picks]
    repeated = sum(np.logical_or.reduce([(slug == earlier) & slug.notna() for earlier in slugs[:i]]).astype("int32") for i, slug in enumerate(slugs) if i)
    longest = picks.apply(lambda col: col.str.len().astype("float64")).max(axis=1).fillna(0.0)
    return pd.DataFrame({"response_id": batch["response_id"], "filled": filled.astype("int32"),
                         "blank": blank.astype("int32"), "repeated": repeated.astype("int32"),
                         "longest": longest.astype("int32")})


SPELLING_WORDS_SCHEMA = "word string, nb_votes long"


@register("without_signs")
def without_signs(text: Column) -> Column:
    """Letters, marks and digits in lower case; everything else becomes a space."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))


@register("spelling_words")
def spelling_words(batch: pd.DataFrame) -> pd.DataFrame:
    """One row per different word of each spelling, with the spelling's votes."""
    words = batch["entry"].fillna("").str.split().map(lambda found: list(dict.fromkeys(found)))
    rows = pd.DataFrame({"word": words, "nb_votes": batch["nb_votes"]}).explode("word")
    return rows[rows["word"].notna()]


@register("voter_share")
def voter_share(df: DataFrame, column: str = "score") -> DataFrame:
    return share_within(df, column, ["username"], "voter_share")


@register("gini")
def gini(values: DataFrame) -> DataFrame:
    """How unevenly the rows share a column's sum: 0 if all have the same, near 1 if one has all.

    In rising order, the i-th of n values is larger than i - 1 others and
    smaller than n - i, which gives the sum of all differences without pairs.
    Equal values are one row with their number.
    """
    counted = value_ranks(values, "value", ascending=True)
    n = values.agg(F.count("value")).scalar()
    total = F.col("value") * F.col("_mult")
    return counted.agg(F.try_divide(F.sum(total * (2 * F.col("_min") + F.col("_mult") - n - 2)), F.max(n) * F.sum(total)))


def ballot_shapes(current: DataFrame) -> DataFrame:
    return apply_row_function(current.select("response_id", *PICK_COLUMNS), "ballot_shape", BALLOT_SHAPE_SCHEMA)
