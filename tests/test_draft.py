"""Spellings grouped into albums without a catalogue, judged by hand-made cases and by the curated list."""

import os
from collections import Counter

from ranktally.plans.draft import draft_albums
from ranktally.plans.poll import Poll


def test_spellings_of_one_album_meet(spark):
    counts = {"ann - élan": 5, "ann – élan": 2, "\tann: élan": 1, "ann elan (deluxe edition)": 1, "élan": 9,
              "bob - elan": 3, "bob - dusk": 2, "cat - dusk": 2, "dusk": 1, "?": 2, "-": 2, "": 1, "1984": 1}
    votes = spark.createDataFrame([(e,) for e, n in counts.items() for _ in range(n)], "entry string")
    found = {r.entry: (r.album, r.votes) for r in draft_albums(votes).collect()}
    # The bare title goes to the album with most votes, and names it since it was typed most often.
    albums = {e: "élan" for e in ("ann - élan", "ann – élan", "\tann: élan", "ann elan (deluxe edition)", "élan")}
    albums |= {"dusk": "bob - dusk"}  # of equal albums the first by name
    assert found == {e: (albums.get(e, e), n) for e, n in counts.items()}
    assert draft_albums(votes.limit(0)).collect() == []


def test_draft_agrees_with_the_curated_list(spark, data_dir):
    poll = Poll.read(spark, os.path.join(data_dir, "sf0.01"))
    draft = draft_albums(poll.votes).join(poll.albums.selectExpr("entry", "album as curated"), "entry").collect()

    def pairs(*columns):
        return sum(n * (n - 1) // 2 for n in Counter(tuple(r[c] for c in columns) for r in draft).values())

    both = pairs("album", "curated")
    assert both >= 0.95 * pairs("curated") and both >= 0.95 * pairs("album")
