"""Streaming jobs: the vote table, the live album leaderboard and hourly submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import parse_form_timestamp
from ..functions.scoring import ScoreRule
from ..operators.ranking import add_rank
from ..plans.ballots import VOTE_COLUMNS, ballot_votes, current_ballots
from ..plans.leaderboard import ALBUM_KEY
from ..session import materialize
from ..sources.schemas import BALLOTS
from .batchlog import BatchLog


#: A batch has fixed costs of seconds, so its size is set in bytes: many small files make few batches.
BYTES_PER_BATCH = 256 << 20


def ballot_stream(spark: SparkSession, landing: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Form responses arriving as Parquet files in ``landing``, oldest files first."""
    return spark.readStream.schema(BALLOTS).option("maxBytesPerTrigger", bytes_per_batch).parquet(landing)


def _winners(versions: DataFrame) -> DataFrame:
    """The current version of each response: latest ``ingested_at``, earliest batch on a redelivery."""
    best = versions.groupBy("response_id").agg(
        F.max(F.struct("ingested_at", (-F.col("_batch")).alias("_nb"))).alias("_w"))
    return best.select("response_id", F.col("_w.ingested_at").alias("ingested_at"),
                       (-F.col("_w._nb")).alias("_batch"))


def _apply_votes(log: BatchLog, batch: DataFrame, batch_id: int, rule: ScoreRule,
                 extra: dict | None = None) -> None:
    cur = current_ballots(batch)
    versions = cur.select("response_id", "ingested_at")
    votes = ballot_votes(cur, rule).select(*VOTE_COLUMNS, "_units", F.col("_ingested").alias("ingested_at"))
    log.write(batch_id, {"versions": versions, "votes": votes, **(extra or {})})


def start_vote_stream(spark: SparkSession, landing: str, log_root: str, checkpoint: str,
                      rule: ScoreRule = ScoreRule(), bytes_per_batch: int = BYTES_PER_BATCH) -> StreamingQuery:
    """Turn arriving responses into scored votes in a batch log, exactly once.

    Each batch keeps the latest version of each response it holds, scores its
    picks, and appends the versions and votes.  Runs until the landing folder
    has been read (``availableNow``); start it again with the same checkpoint
    to pick up newer files.
    """
    log = BatchLog(spark, log_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        if not log.committed(batch_id):
            _apply_votes(log, batch, batch_id, rule)

    return ballot_stream(spark, landing, bytes_per_batch).writeStream \
        .foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_votes(spark: SparkSession, log_root: str) -> DataFrame:
    """The vote table: for every response, the votes of its latest version only.

    A later version replaces its response's earlier votes, also when it has no
    votes at all (a removed name or emptied form).
    """
    log = BatchLog(spark, log_root)
    versions, votes = log.read("versions"), log.read("votes")
    if versions is None or votes is None:
        return spark.createDataFrame([], "response_id long, username string, entry string, position long, "
                                         "score double, top_size long")
    keep = _winners(versions)
    return votes.join(keep, ["response_id", "ingested_at", "_batch"], "left_semi").select(*VOTE_COLUMNS)


def start_leaderboard_stream(spark: SparkSession, landing: str, log_root: str, checkpoint: str,
                             albums: DataFrame, rule: ScoreRule = ScoreRule(),
                             bytes_per_batch: int = BYTES_PER_BATCH) -> StreamingQuery:
    """Keep per-spelling vote totals up to date as responses arrive.

    For the responses in a batch, the previously current version's votes are
    retracted and the new current version's votes added, and the batch logs
    the change per spelling.  Of earlier batches only the versions within the
    batch's range of response ids are read, and votes only of batches that
    hold a replaced version, so the work follows the batch and not the past.
    The catalogue is static; :func:`live_leaderboard` joins it at read time.
    """
    log = BatchLog(spark, log_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        cur = current_ballots(batch)
        new_versions = cur.select("response_id", "ingested_at").withColumn("_batch", F.lit(batch_id).cast("long"))
        new_votes = ballot_votes(cur, rule).select("response_id", F.col("_ingested").alias("ingested_at"),
                                                  "entry", "_units").withColumn("_batch", F.lit(batch_id).cast("long"))
        old_versions = log.read("versions")
        if old_versions is None:
            before = new_versions.limit(0)
            all_versions = new_versions
        else:
            ids = cur.agg(F.min("response_id"), F.max("response_id")).first()
            touched = old_versions.where(F.col("response_id").between(*map(F.lit, ids))) \
                .join(new_versions.select("response_id"), "response_id", "left_semi")
            before = _winners(touched)
            all_versions = touched.unionByName(new_versions)
        after = _winners(all_versions)
        changed = after.where(F.col("_batch") == batch_id).select("response_id")
        plus = new_votes.join(after, ["response_id", "ingested_at", "_batch"], "left_semi") \
            .select("entry", F.lit(1).alias("_n"), "_units")
        deltas = plus
        retract = materialize(before.join(changed, "response_id", "left_semi"))
        old_votes = log.read("votes", {row[0] for row in retract.select("_batch").distinct().collect()})  # batch numbers
        if old_votes is not None:
            minus = old_votes.join(retract, ["response_id", "ingested_at", "_batch"], "left_semi") \
                .select("entry", F.lit(-1).alias("_n"), (-F.col("_units")).alias("_units"))
            deltas = plus.unionByName(minus)
        delta = deltas.groupBy("entry").agg(F.sum("_n").alias("_n"), F.sum("_units").alias("_units"))
        log.write(batch_id, {"versions": new_versions.drop("_batch").sortWithinPartitions("response_id"),
                             "votes": new_votes.drop("_batch"),
                             "changes": delta})

    return ballot_stream(spark, landing, bytes_per_batch).writeStream \
        .foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def live_leaderboard(spark: SparkSession, log_root: str, albums: DataFrame,
                     rule: ScoreRule = ScoreRule()) -> DataFrame:
    """Album totals, vote counts and overall dense rank from the changes of all batches."""
    changes = BatchLog(spark, log_root).read("changes")
    if changes is None:
        return spark.createDataFrame([], "album string, family string, genre string, origin string, "
                                         "total_score double, nb_votes long, rank long")
    current = changes.groupBy("entry").agg(F.sum("_n").alias("_n"), F.sum("_units").alias("_units")).where("_n <> 0")
    attrs = albums.select("entry", *ALBUM_KEY)
    for c in ALBUM_KEY:
        attrs = attrs.where(F.col(c).isNotNull())
    rows = current.join(attrs, "entry").groupBy(*ALBUM_KEY).agg(
        F.sum("_n").cast("long").alias("nb_votes"), F.sum(F.col("_units").cast("decimal(38,0)")).alias("_u"))
    rows = rows.select(*ALBUM_KEY, rule.total_from_units(F.col("_u")).alias("total_score"), "nb_votes")
    return add_rank(rows, "total_score", "rank").select(*ALBUM_KEY, "total_score", "nb_votes", "rank")


def start_hourly_stream(spark: SparkSession, landing: str, log_root: str, checkpoint: str,
                        bytes_per_batch: int = BYTES_PER_BATCH) -> StreamingQuery:
    """Log every delivered version with the clock hour of its submission.

    Redeliveries share ``response_id`` and ``ingested_at`` and are told apart
    when the log is read, so a file that lands late, however old, counts.
    Versions whose submission text is missing or unreadable are not counted.
    The hour comes from the submission text, so rows arriving days late still
    land in their own hour when the log is read.
    """
    log = BatchLog(spark, log_root)
    stream = ballot_stream(spark, landing, bytes_per_batch)
    hour = F.date_trunc("hour", parse_form_timestamp("submitted_at", strict=False)).cast("timestamp_ntz")
    tagged = stream.select("response_id", "ingested_at", hour.alias("hour_start")) \
        .where(F.col("hour_start").isNotNull())

    def each(batch: DataFrame, batch_id: int) -> None:
        if not log.committed(batch_id):
            log.write(batch_id, {"versions": batch})

    return tagged.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def hourly_counts(spark: SparkSession, log_root: str) -> DataFrame:
    """Distinct versions and distinct responses per submission hour, from the log."""
    versions = BatchLog(spark, log_root).read("versions")
    if versions is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, versions long, responses long")
    distinct = versions.select("hour_start", "response_id", "ingested_at").distinct()
    return distinct.groupBy("hour_start").agg(F.count(F.lit(1)).alias("versions"),
                                              F.count_distinct("response_id").alias("responses")) \
        .select("hour_start", F.col("versions").cast("long"), F.col("responses").cast("long"))
