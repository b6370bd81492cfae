"""Spelling normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def entry_slug(pick: Column | str) -> Column:
    """A pick as a catalogue spelling: Unicode lower case, outer U+0020 spaces removed.

    Tabs, inner spaces, accents and punctuation are kept on purpose, so that
    curators see every distinct spelling voters typed.
    """
    return F.trim(F.lower(F.col(pick) if isinstance(pick, str) else pick))
