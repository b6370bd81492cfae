"""Form responses: current versions, scored votes and response-level checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_parts, parse_form_timestamp
from ..functions.hashing import fingerprint
from ..functions.scoring import ScoreRule, share
from ..functions.text import entry_slug
from ..session import never_broadcast, shuffle_partitions
from ..sources.schemas import PICK_COLUMNS

VOTE_COLUMNS = ("response_id", "username", "entry", "position", "score", "top_size")


def current_ballots(ballots: DataFrame, key: str = "response_id", version: str = "ingested_at") -> DataFrame:
    """One row per response: the version with the latest ``ingested_at``.

    ``max`` over a struct led by the version column picks the latest row and
    breaks exact ties deterministically; redelivered copies collapse into one.
    The aggregate combines map-side, so repeated deliveries never pile up in a
    single task.
    """
    rest = [c for c in ballots.columns if c not in (key, version)]
    # An explicit width on the key: the aggregate reuses this partitioning (one
    # shuffle), and the vote explosion that follows multiplies rows ~8x, so the
    # partitions must not be coalesced by the size of the ballots alone.
    width = shuffle_partitions(ballots.sparkSession)
    latest = ballots.repartition(width, key).groupBy(key).agg(F.max(F.struct(version, *rest)).alias("_v"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in ballots.columns])


def pick_list(picks: Sequence[str] = PICK_COLUMNS):
    """Non-null pick cells in column order; skipped cells close up."""
    return F.array_compact(F.array(*[F.col(c) for c in picks]))


def ballot_votes(current: DataFrame, rule: ScoreRule = ScoreRule(),
                 picks: Sequence[str] = PICK_COLUMNS, carry: Sequence[str] = ()) -> DataFrame:
    """One scored vote per pick of each ballot that names a voter.

    Columns: response_id, username, entry, position, score, top_size, the
    exact score ``_units`` used for totals, and the ballot's ``_ingested``
    time and ``_submitted`` text for arrival and calendar analyses.  ``carry``
    names further ballot-level columns to copy onto each vote, so per-ballot
    work (such as parsing a date) is done once per ballot, not per pick.  Runs as a single generate step in
    the scan stage, with no shuffle.  What joins the votes next does so by a
    shuffle (see :func:`~ranktally.session.never_broadcast`).
    """
    listed = current.where(F.col("username").isNotNull()) \
        .select("response_id", "username", "ingested_at", "submitted_at", *carry, pick_list(picks).alias("_picks"))
    exploded = listed.select("response_id", "username", "ingested_at", "submitted_at", *carry,
                             F.size("_picks").cast("long").alias("top_size"),
                             F.posexplode("_picks").alias("_p", "_pick"))
    position = (F.col("_p") + 1).cast("long")
    size = F.col("top_size")
    return never_broadcast(exploded.select(
        "response_id", "username",
        entry_slug(F.col("_pick")).alias("entry"),
        position.alias("position"),
        rule.score(position, size).alias("score"),
        "top_size",
        rule.score_units(position, size).alias("_units"),
        F.col("ingested_at").alias("_ingested"),
        F.col("submitted_at").alias("_submitted"),
        *carry,
    ))


def ingest_split(current: DataFrame, picks: Sequence[str] = PICK_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Current ballots that can yield votes, and the rest with a reason.

    ``no_voter`` when the username is null, else ``no_picks`` when every pick
    cell is null.  Blank names and blank picks are kept: they are data, not errors.
    """
    any_pick = F.size(pick_list(picks)) > 0
    usable = F.col("username").isNotNull() & any_pick
    clean = current.where(usable)
    quarantine = current.where(~usable).withColumn(
        "reason", F.when(F.col("username").isNull(), F.lit("no_voter")).otherwise(F.lit("no_picks")))
    return clean, quarantine


def ballot_dates(current: DataFrame, day_first: bool = True) -> DataFrame:
    """Submission text parsed into ``datetime`` plus its date, year, month and day."""
    ts = parse_form_timestamp("submitted_at", day_first=day_first)
    parsed = current.select("response_id", "submitted_at", ts.alias("datetime"))
    return parsed.select("response_id", "submitted_at", "datetime",
                         *[c.alias(n) for n, c in date_parts(F.col("datetime")).items()])


def ballot_fingerprints(current: DataFrame, picks: Sequence[str] = PICK_COLUMNS) -> DataFrame:
    """An order-sensitive MD5 of voter and pick cells, nulls and lengths marked."""
    return current.select("response_id", fingerprint(["username", *picks]).alias("fingerprint"))


def duplicate_groups(current: DataFrame, picks: Sequence[str] = PICK_COLUMNS) -> DataFrame:
    """Sets of two or more responses with the same voter and the same pick list.

    Grouping is on the (username, picks) value itself; each group emits its
    sorted response ids, which is the requested output.
    """
    listed = current.where(F.col("username").isNotNull()) \
        .select("response_id", "username", pick_list(picks).alias("picks"))
    groups = listed.groupBy("username", "picks").agg(
        F.sort_array(F.collect_list("response_id")).alias("response_ids"),
        F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("username", "picks", "response_ids", "copies")


def quality_report(ballots: DataFrame, picks: Sequence[str] = PICK_COLUMNS) -> DataFrame:
    """One row of data-quality counts over the raw responses."""
    current = current_ballots(ballots)
    raw = ballots.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("response_id").alias("responses"))
    distinct_rows = ballots.distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    edited = ballots.groupBy("response_id").agg(F.count_distinct("ingested_at").alias("_versions")) \
        .where(F.col("_versions") >= 2).agg(F.count(F.lit(1))).scalar()

    cells = [F.col(c) for c in picks]
    slugs = [entry_slug(c) for c in cells]
    gapped = F.lit(False)
    for i in range(len(cells) - 1):
        later = F.lit(False)
        for c in cells[i + 1:]:
            later = later | c.isNotNull()
        gapped = gapped | (cells[i].isNull() & later)
    repeated = F.lit(False)
    for i in range(len(slugs)):
        for j in range(i + 1, len(slugs)):
            repeated = repeated | F.coalesce(slugs[i] == slugs[j], F.lit(False))
    submitted = parse_form_timestamp("submitted_at")
    late = F.coalesce(F.col("ingested_at") > submitted + F.expr("INTERVAL 24 HOURS"), F.lit(False))

    def flag(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    checks = current.agg(F.struct(
        flag(F.col("username").isNull()).alias("null_username"),
        flag(F.col("username").isNotNull() & (F.trim(F.col("username")) == "")).alias("blank_username"),
        flag(F.size(pick_list(picks)) == 0).alias("no_picks"),
        flag(gapped).alias("gapped"),
        flag(repeated).alias("repeated_pick"),
        flag(late).alias("late"),
    )).scalar()
    return raw.select(
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - distinct_rows).cast("long").alias("redelivered"),
        F.col("responses").cast("long").alias("responses"),
        F.coalesce(edited, F.lit(0)).cast("long").alias("edited"),
        checks.alias("_c"),
    ).select("rows", "redelivered", "responses", "edited", "_c.*")


def resubmissions(current: DataFrame) -> DataFrame:
    """Voter names with two or more current ballots, and their first and last submission."""
    ts = parse_form_timestamp("submitted_at")
    return current.where(F.col("username").isNotNull()) \
        .groupBy("username").agg(F.count(F.lit(1)).alias("ballots"),
                                 F.min(ts).alias("first_submitted"),
                                 F.max(ts).alias("last_submitted")) \
        .where(F.col("ballots") >= 2) \
        .select("username", F.col("ballots").cast("long"), "first_submitted", "last_submitted")


def length_distribution(votes: DataFrame) -> DataFrame:
    """Ballots per ballot length, and each length's share of all ballots."""
    ballots = votes.where(F.col("position") == 1).groupBy("top_size").agg(F.count(F.lit(1)).alias("ballots"))
    total = ballots.agg(F.sum("ballots")).scalar()
    return ballots.select("top_size", F.col("ballots").cast("long"), share(F.col("ballots"), total).alias("share")) \
        .orderBy("top_size")


def daily_calendar(dated: DataFrame, date_col: str = "date_") -> DataFrame:
    """Every calendar day from the first to the last non-null date, one row each."""
    span = dated.agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    return span.where(F.col("_first").isNotNull()) \
        .select(F.explode(F.sequence("_first", "_last")).alias("day"))


def daily_ballots_filled(current: DataFrame) -> DataFrame:
    """Ballots per submission day on an unbroken calendar, with a running total.

    The calendar spans the poll's days (a one-row range expanded in place);
    the running total is a window over that calendar, whose length is the
    number of days, not the number of ballots.
    """
    dated = ballot_dates(current).where(F.col("date_").isNotNull())
    per_day = dated.groupBy(F.col("date_").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    days = daily_calendar(dated)
    filled = days.join(per_day, "day", "left").select("day", F.coalesce("_n", F.lit(0)).cast("long").alias("ballots"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("day", "ballots", F.sum("ballots").over(running).cast("long").alias("cumulative_ballots")) \
        .orderBy("day")


def curation_progress(full: DataFrame) -> DataFrame:
    """Per ingestion day of the ballots: votes, votes whose spelling is catalogued, and that share."""
    per_day = full.groupBy(F.to_date("_ingested").alias("day")).agg(
        F.count(F.lit(1)).alias("votes"), F.count("album").alias("catalogued"))
    return per_day.select("day", F.col("votes").cast("long"), F.col("catalogued").cast("long"),
                          share(F.col("catalogued"), F.col("votes")).alias("share")).orderBy("day")
