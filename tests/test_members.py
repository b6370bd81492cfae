"""Recommendations for members, and the release of ballots without names."""

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ranktally import queries as Q
from ranktally.plans import recommend, release
from ranktally.plans.ballots import ballot_votes
from ranktally.plans.poll import Poll
from ranktally.sources.outputs import OutputStore
from ranktally.sources.tables import read_table

from .compare import same_rows


def test_recommendations_find_more_hidden_albums_than_the_most_listed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    albums = Poll.read(spark, folder).stored_albums
    listed = recommend.listed_albums(read_table(spark, folder, "member_lists"), albums)
    pairs = recommend.hide_last(listed).collect()
    known, hidden = {}, {r["username"]: r["album"] for r in pairs if r["hidden"]}
    for r in pairs:
        if not r["hidden"]:
            known.setdefault(r["username"], set()).add(r["album"])
    found = {}
    for r in sorted(Q.album_recommendations(spark, folder).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["username"], []).append((r["rank"], r["album"]))
    assert found.keys() == known.keys()
    every = {r[0] for r in albums.select("album").distinct().collect()}
    for name, albums_found in found.items():
        assert [rank for rank, _ in albums_found] == list(range(1, 11))
        assert len({album for _, album in albums_found} & every - known[name]) == 10
    order = [a for a, _ in sorted(Counter(a for own in known.values() for a in own).items(), key=lambda x: (-x[1], x[0]))]
    most_listed = sum(album in [a for a in order if a not in known[name]][:10] for name, album in hidden.items())
    assert sum(album in [a for _, a in found[name]] for name, album in hidden.items()) > 1.5 * most_listed


def test_recommendations_end_with_the_albums(spark):
    """Of five albums, "a" has two left and "b", who shares no list with anybody, four."""
    listed = spark.createDataFrame([("a", 1, 0, "V"), ("a", 1, 1, "W"), ("a", 2, 0, "X"), ("c", 3, 0, "W"), ("c", 3, 1, "Y"), ("b", 4, 0, "Z")],
                                   "username string, list_id long, place int, album string")
    every = listed.select("album").distinct()
    got = sorted(tuple(r) for r in recommend.recommend(listed, listed.select("username", "album").distinct(), every, k=4).collect())
    assert got == [("a", 1, "Y"), ("a", 2, "Z"), ("b", 1, "W"), ("b", 2, "V"), ("b", 3, "X"), ("b", 4, "Y"), ("c", 1, "V"), ("c", 2, "X"), ("c", 3, "Z")]
    assert recommend.recommend(listed.limit(0), listed.limit(0), every).count() == 0


KEY = b"made up for the test"


def test_release_keeps_votes_and_hides_names(spark, small, tmp_path):
    poll = Poll.read(spark, small)
    store = OutputStore(spark, str(tmp_path))
    got = release.publish(poll.current, store, KEY)
    assert got.columns == ["response_id", "voter", *(f"pick_{i}" for i in range(1, 16))]
    names = {r["response_id"]: r["username"] for r in poll.current.collect()}
    voters = {r["response_id"]: r["voter"] for r in got.collect()}
    assert voters == {i: None if name is None else "voter-" + hmac.new(KEY, name.encode(), "sha256").hexdigest() for i, name in names.items()}
    # Scored like the ballots themselves, the release gives the same votes.
    scored = ballot_votes(got.withColumnsRenamed({"voter": "username"}).withColumns({"ingested_at": F.lit(None), "submitted_at": F.lit(None)}))
    columns = ["response_id", "entry", "position", "score", "top_size"]
    ok, why = same_rows([tuple(r) for r in scored.select(columns).collect()], [tuple(r) for r in poll.user_entries.select(columns).collect()])
    assert ok, why


def test_guessed_names_cannot_be_confirmed_without_the_secret(spark, tmp_path):
    names = ["ana", "Ana", "", " ", None, "voter--00"]
    current = spark.createDataFrame([(i, n, *[None] * 15) for i, n in enumerate(names)], "response_id long, username string, " + ", ".join(f"pick_{i} string" for i in range(1, 16)))
    store = OutputStore(spark, str(tmp_path))
    voters = [r["voter"] for r in release.publish(current, store).orderBy("response_id").collect()]
    assert voters == [r["voter"] for r in release.publish(current, store).orderBy("response_id").collect()]
    assert voters[4] is None and len(set(voters)) == 6 and all(v.startswith("voter---") for v in voters if v)
    digests = {v.removeprefix("voter---") for v in voters if v}
    for guess in (n.encode() for n in names if n is not None):
        tries = [hashlib.new(kind, guess).hexdigest() for kind in ("md5", "sha1", "sha256", "sha512")]
        tries += [hmac.new(key, guess, "sha256").hexdigest() for key in (b"", b"secret", b"ranktally", b"\0" * 32)]
        assert not digests & set(tries)
    assert [r["voter"] for r in release.anonymised(current, b"other").orderBy("response_id").collect()][0] != voters[0]
    with pytest.raises(ValueError, match="64 bytes"):
        release.keyed_hash(F.lit("x"), b"k" * 65)
