"""Learned suggestions for the curators and taste groups of voters.

* ``predict_families``: a family for each uncatalogued spelling, voted by the
  family profiles of the voters who picked it.
* ``suggest_albums``: a catalogue album for each uncatalogued spelling, from a
  normalised spelling key and, failing that, the words that they share.
* ``taste_clusters``: k-means groups of voters over their family weights.

All three are Spark jobs (aggregations, joins and MLlib estimators); nothing
is collected to the driver except the fixed list of taxonomy families used as
pivot values.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, never_broadcast

# Suffixes voters add to a title that name an edition, not a different album.
EDITION_SUFFIX = r"\s*[\(\[][^\)\]]*(edition|version|remaster(ed)?|deluxe|bonus)[^\)\]]*[\)\]]\s*$"


def spelling_key(col) -> F.Column:
    """A looser key than the entry spelling: case, punctuation and edition suffixes removed.

    Apply it to text whose accents were already decomposed and stripped (see
    :func:`add_spelling_key`).
    """
    text = F.regexp_replace(F.lower(col), EDITION_SUFFIX, "")
    text = F.regexp_replace(text, r"[\s\-–—:_/.,!?'\"]+", " ")
    return F.trim(text)


# Precomposed accented Latin letters, grouped by the base letter they fold to.
ACCENT_GROUPS = {
    "a": "àáâãäåāăą", "e": "èéêëēĕėęě", "i": "ìíîïĩīĭį", "o": "òóôõöøōŏő", "u": "ùúûüũūŭůűų",
    "y": "ýÿ", "c": "çćĉċč", "n": "ñńņň", "s": "śŝşš", "z": "źżž", "d": "ðđ", "l": "ł",
}
ACCENTED = "".join(ACCENT_GROUPS.values())
UNACCENTED = "".join(base * len(group) for base, group in ACCENT_GROUPS.items())


def add_spelling_key(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add the loose key of ``column``: combining marks dropped and accented letters mapped to base letters."""
    plain = F.translate(F.regexp_replace(F.lower(F.col(column)), r"\p{M}", ""), ACCENTED, UNACCENTED)
    return df.withColumn(out, spelling_key(plain))


def predict_families(votes: DataFrame, albums: DataFrame, profiles: DataFrame) -> DataFrame:
    """Family guess per uncatalogued spelling from its voters' family weights.

    Votes for uncatalogued spellings are first counted per (spelling, voter),
    so a shared name such as a placeholder is one weighted row, then joined
    to the voters' family weights.  A family gains by every vote of a voter
    who likes it more than voters do on the whole, and starts from its overall
    share, so a family isn't chosen merely because everybody lists it.  Half
    of the overall shares is mixed into each voter's weights, since few votes
    say little.  ``confidence`` is the best family's probability among those
    that the voters list.
    """
    unknown = votes.join(albums.select("entry"), "entry", "left_anti") \
        .groupBy("entry", "username").agg(F.count(F.lit(1)).alias("_n"))
    total = Window.partitionBy()
    shares = profiles.groupBy("family").agg(F.sum("weight").alias("_sum")) \
        .select("family", (F.col("_sum") / F.sum("_sum").over(total)).alias("_share")).where("_share > 0")  # a row a family
    # Of (weight + share) / (2 * share) the half is left out: it is the same for all families, also those a voter doesn't list.
    weights = profiles.join(shares, "family") \
        .select("username", "family", "_share", F.log1p(F.col("weight") / 100 / F.col("_share")).alias("_gain"))
    scored = unknown.join(weights, "username").groupBy("entry", "family") \
        .agg(F.round(F.sum(F.col("_n") * F.col("_gain")) + F.log(F.first("_share")), 9).alias("_w"))
    per_entry = scored.groupBy("entry").agg(
        F.max_by("family", F.struct("_w", F.col("family"))).alias("family"),
        F.max("_w").alias("_best"), F.collect_list("_w").alias("_all")) \
        .withColumn("_odds", F.aggregate("_all", F.lit(0.0), lambda so_far, w: so_far + F.exp(w - F.col("_best"))))
    voters = unknown.groupBy("entry").agg(F.count(F.lit(1)).alias("voters"), F.sum("_n").alias("votes"))
    return per_entry.join(voters, "entry").select(
        "entry", "family", (1 / F.col("_odds")).alias("confidence"),
        F.col("voters").cast("long"), F.col("votes").cast("long"))


#: Of texts of up to so many words, those that meet share three words of their rarest; of longer ones, a single word.
SHORT = 12
#: Words that are put last when a text's rarest are chosen.
COMMON_WORDS = 100


def _word_keys(words: Column) -> Column:
    """Hashes by which a text meets all texts whose words overlap with its own by more than half.

    Texts of a and b words, c of them shared, overlap by more than half if
    c > (a + b) / 3.  With all words in one order, the first k shared ones then stand
    among the first a - c + k of the one and b - c + k of the other.
    """
    size = F.size(words)

    def keys(other: Column) -> Column:
        shared = F.floor((size + other) / 3).cast("int") + 1
        k = F.when(F.greatest(size, other) > SHORT, 1).otherwise(F.least(shared, F.lit(3)))
        first = F.slice(words, 1, F.greatest(size - shared + k, F.lit(0)))
        after = lambda i: F.slice(first, i + 2, F.size(first))
        pairs = F.flatten(F.transform(first, lambda a, i: F.transform(after(i), lambda b: F.array(a, b))))
        threes = F.flatten(F.transform(first, lambda a, i: F.flatten(F.transform(after(i), lambda b, j: F.transform(
            F.slice(first, i + j + 3, F.size(first)), lambda c: F.array(a, b, c))))))
        chosen = F.when(k == 1, F.transform(first, lambda a: F.array(a))).when(k == 2, pairs).otherwise(threes)
        return F.when(shared > F.least(size, other), F.array().cast("array<bigint>")) \
            .otherwise(F.transform(chosen, lambda some: F.xxhash64(F.least(size, other), F.greatest(size, other), some)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.floor(size / 2).cast("int") + 1, 2 * size - 1), keys)))


def suggest_albums(spellings: DataFrame, catalogue: DataFrame, threshold: float = 0.5) -> DataFrame:
    """A catalogue album for each spelling in ``spellings`` (column ``entry``).

    First an exact match on the loose key against every filed spelling and
    album name; the rest are matched by their sets of words against the same
    keys, keeping all pairs with Jaccard distance below ``threshold`` (at most
    0.5) and the closest album per spelling.  Columns: entry, album, method, distance.
    """
    if threshold > 0.5:
        raise ValueError("texts meet only if more than half of their words are shared")
    filed = add_spelling_key(catalogue.where(F.col("entry").isNotNull()).select("entry", "album"), "entry", "_k") \
        .unionByName(add_spelling_key(catalogue.select(F.col("album").alias("entry"), "album"), "entry", "_k")) \
        .groupBy("_k").agg(F.min("album").alias("album"))
    filed = materialize(filed)
    wanted = materialize(add_spelling_key(spellings.select("entry").distinct(), "entry", "_k").join(filed, "_k", "left"))
    exact = wanted.where("album is not null").select("entry", "album", F.lit("key").alias("method"), F.lit(0.0).alias("distance"))

    words = F.array_remove(F.array_distinct(F.split("_k", " ")), "")
    common = filed.select(F.explode(words).alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word").limit(COMMON_WORDS) \
        .agg(F.sort_array(F.collect_list(F.struct("count", "word")))["word"]).scalar()

    def keyed(df: DataFrame, name: str) -> DataFrame:
        ordered = F.transform(F.sort_array(F.transform(words, lambda w: F.struct(F.array_position("_common", w).alias("place"), w.alias("word")))), lambda w: w["word"])
        listed = df.withColumn("_common", common).select(name, ordered.alias(f"{name}_words"))
        return listed.select("*", F.explode(_word_keys(F.col(f"{name}_words"))).alias("_key"))

    met = never_broadcast(keyed(wanted.where("album is null"), "entry")).join(keyed(filed, "album"), "_key")
    shared = F.size(F.array_intersect("entry_words", "album_words"))
    distance = 1 - shared / (F.size("entry_words") + F.size("album_words") - shared)
    fuzzy = met.select("entry", "album", distance.alias("distance")).where(F.col("distance") < threshold) \
        .groupBy("entry").agg(F.min(F.struct("distance", "album")).alias("_best")) \
        .select("entry", "_best.album", F.lit("words").alias("method"), "_best.distance")
    return exact.unionByName(fuzzy)


def taste_clusters(profiles: DataFrame, families: list[str], k: int = 6, seed: int = 7,
                   max_iter: int = 100_000, tol: float = 1e-6) -> DataFrame:
    """Voters grouped by k-means over their family weights, iterated until the centres settle.

    The weights are stored, because k-means reads them several times to start from.
    """
    wide = materialize(profiles.groupBy("username").pivot("family", families).agg(F.sum("weight")).na.fill(0.0))
    features = VectorAssembler(inputCols=families, outputCol="_features").transform(wide)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features",
                   predictionCol="cluster").fit(features)
    return model.transform(features).select("username", F.col("cluster").cast("long"), *families)
