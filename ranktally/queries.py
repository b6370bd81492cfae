"""Poll queries as functions of a session and a folder of raw tables.

Every function reads ``ballots``, ``album_catalogue`` and ``genre_families``
Parquet tables from ``folder`` and returns a DataFrame for the caller to run or
write.  Building one may already store small shared tables (see
:class:`~ranktally.plans.poll.Poll`); jobs save their outputs right away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import ballots as B
from .plans import catalogue as C
from .plans import leaderboard as L
from .plans import voters as V
from .plans.poll import Poll


def user_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One scored vote per pick of each current ballot."""
    return Poll.read(spark, folder).user_entries


def entries_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct voted spellings: the curators' worklist."""
    return Poll.read(spark, folder).entries_deduplicated


def genres_list(spark: SparkSession, folder: str) -> DataFrame:
    """The genre taxonomy, copied unchanged."""
    return Poll.read(spark, folder).genres_list


def albums_list_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with genre family, one album row per spelling."""
    return Poll.read(spark, folder).albums


def catalogue_with_family(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row joined to its genre family, before deduplication."""
    return Poll.read(spark, folder).catalogue_with_family


def entries_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every vote with its catalogued album's attributes (null when uncatalogued)."""
    return Poll.read(spark, folder).entries_full.select(*L.ENTRIES_FULL_COLUMNS)


def genre_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Score, votes and vote share per genre."""
    return Poll.read(spark, folder).genre_stats


def family_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Score, votes and vote share per genre family."""
    return Poll.read(spark, folder).family_stats


def country_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Score, votes and vote share per country of origin."""
    return Poll.read(spark, folder).country_stats


def album_stats_final(spark: SparkSession, folder: str) -> DataFrame:
    """The album leaderboard with ranks, family weight and rarity."""
    return Poll.read(spark, folder).album_stats_final


def entries_final(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued votes with album statistics, popularity, edginess and voter share."""
    return Poll.read(spark, folder).entries_final


def user_stats_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Taste profile per voter and genre family."""
    return Poll.read(spark, folder).user_stats_by_family


def edgelord_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Voters by mean edginess of their catalogued picks, edgiest first."""
    return Poll.read(spark, folder).edgelord_ranking


def user_picks_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued vote ranked over the poll by its album's rarity."""
    return Poll.read(spark, folder).user_picks_ranking


def score_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """The exact interpolated 0.666 quantile of total score over catalogued votes."""
    return Poll.read(spark, folder).popularity_threshold


# --- analyses over the leaderboard --------------------------------------------

def votes_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Votes outside the US within each ballot's top three (missing origin passes)."""
    return L.filter_votes(Poll.read(spark, folder).entries_full)


def album_stats_long(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard in long form: one row per album row and statistic."""
    return L.album_stats_long(Poll.read(spark, folder).album_stats)


def album_rank_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Album ranks under the min, max, average and first tie methods."""
    return L.rank_methods(Poll.read(spark, folder).album_rows)


def genre_share_of_family(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's share of its family's total score."""
    return L.genre_share_of_family(Poll.read(spark, folder).album_rows)


def category_stats_union(spark: SparkSession, folder: str) -> DataFrame:
    """Genre, family and country summaries in one table."""
    p = Poll.read(spark, folder)
    return L.category_union(p.genre_stats, p.family_stats, p.country_stats)


def family_stats_all_families(spark: SparkSession, folder: str) -> DataFrame:
    """Family summary over the whole taxonomy, zeros for families without votes."""
    p = Poll.read(spark, folder)
    return L.families_conformed(p.family_stats, p.taxonomy)


def top_albums_per_family(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten family ranks of each family, ties included."""
    return L.top_per_family(Poll.read(spark, folder).album_stats)


def album_voter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per leaderboard album: votes, distinct voters and distinct ballots."""
    return L.album_voter_counts(Poll.read(spark, folder).entries_full)


def album_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings used for each catalogued album, with votes and voters."""
    return L.spelling_variants(Poll.read(spark, folder).entries_full)


def album_position_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Votes per leaderboard album and ballot position."""
    return L.position_distribution(Poll.read(spark, folder).entries_full)


# --- voters -------------------------------------------------------------------

def voter_family_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric vote measure summed per voter and family."""
    return V.family_sums(Poll.read(spark, folder).popular_votes)


def voter_family_genre_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Voter-by-family scores spread onto every genre of the family."""
    p = Poll.read(spark, folder)
    return V.family_genre_fanout(p.user_stats_by_family, p.taxonomy)


# --- catalogue ----------------------------------------------------------------

def entry_catalogue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Voted and catalogued spellings matched in full, with counts on both sides."""
    p = Poll.read(spark, folder)
    return C.entry_coverage(p.votes, p.catalogue)


def entries_needing_curation(spark: SparkSession, folder: str) -> DataFrame:
    """Voted spellings missing from the catalogue, most voted first."""
    p = Poll.read(spark, folder)
    return C.needing_curation(p.votes, p.catalogue)


# --- ballots ------------------------------------------------------------------

def ballot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Submission text parsed into timestamp, date, year, month and day."""
    return Poll.read(spark, folder).ballot_dates


def ballot_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive MD5 fingerprint of each current ballot."""
    return B.ballot_fingerprints(Poll.read(spark, folder).current)


def duplicate_ballot_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Different responses with the same voter and the same picks in order."""
    return B.duplicate_groups(Poll.read(spark, folder).current)


def ballot_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row data quality summary of the raw responses."""
    return B.quality_report(Poll.read(spark, folder).ballots)


def voter_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Voter names with several current ballots, first and last submission."""
    return B.resubmissions(Poll.read(spark, folder).current_of("username", "submitted_at"))


def ballot_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ballots and share per ballot length."""
    return B.length_distribution(Poll.read(spark, folder).votes)


def daily_ballots_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Ballots per day over an unbroken calendar, with a running total."""
    return B.daily_ballots_filled(Poll.read(spark, folder).current_of("submitted_at"))


def ballot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land current ballots: usable ones are returned and saved, the rest quarantined with a reason."""
    from .plans.jobs import ingest
    return ingest(Poll.read(spark, folder), output_store(spark, folder))


# --- approximate summaries ----------------------------------------------------

def approx_distinct_voters(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct voter names."""
    from .operators.sketches import approx_distinct
    return approx_distinct(Poll.read(spark, folder).current_of("username"), "username", "voters")


def approx_distinct_entries(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct voted spellings."""
    from .operators.sketches import approx_distinct
    return approx_distinct(Poll.read(spark, folder).votes, "entry", "entries")


def approx_score_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the 0.666 quantile of total score over catalogued votes."""
    from .operators.sketches import approx_quantile
    p = Poll.read(spark, folder)
    catalogued = p.votes.select("entry").join(p.albums_by_spelling.select("entry", "total_score"), "entry")
    return approx_quantile(catalogued, "total_score", V.POPULARITY_QUANTILE)


def approx_heavy_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Albums with at least 1% of catalogued votes, from one-pass Misra-Gries summaries."""
    from .operators.sketches import heavy_hitters
    full = Poll.read(spark, folder).entries_full
    return heavy_hitters(full.where(full["album"].isNotNull()), "album", support=0.01, error=0.0025)


# --- jobs writing named outputs -------------------------------------------------

def output_store(spark: SparkSession, folder: str):
    """Where the jobs keep their outputs for the tables in ``folder``: under the shared folder."""
    import hashlib

    from .session import shared_dir
    from .sources.outputs import OutputStore
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return OutputStore(spark, f"{shared_dir(spark)}/poll-outputs/{key}")


def process_entries(spark: SparkSession, folder: str) -> DataFrame:
    """First job: votes, the spelling worklist and the taxonomy copy, saved by name."""
    from .plans.jobs import process_entries as job
    return job(Poll.read(spark, folder), output_store(spark, folder))


def process_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Second job: the deduplicated catalogue, saved by name."""
    from .plans.jobs import process_albums as job
    return job(Poll.read(spark, folder), output_store(spark, folder))


def album_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Third job: entries_full, the three summaries and the leaderboard, saved by name."""
    from .plans.jobs import album_stats as job
    return job(Poll.read(spark, folder), output_store(spark, folder))


def user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fourth job: enriched votes and voter profiles and rankings, saved by name."""
    from .plans.jobs import user_stats as job
    return job(Poll.read(spark, folder), output_store(spark, folder))


def poll_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """All four jobs in order, resumable; returns the leaderboard."""
    from .plans.jobs import full_run
    return full_run(Poll.read(spark, folder), output_store(spark, folder))


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """One workbook per genre family: its leaderboard rows, genre shares and voter profiles."""
    from .plans.reports import export_reports
    p = Poll.read(spark, folder)
    voters = p.user_stats_by_family  # first: it stores the votes per spelling, which the leaderboard takes up
    tables = {"albums": p.album_stats_final, "genres": L.genre_share_of_family(p.album_stats), "voters": voters}
    target = f"{output_store(spark, folder).root}/reports"
    return export_reports(tables, "family", target, prefix="family")


def declarative_run(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard computed by a configured chain of generic steps."""
    from .plans.poll_steps import leaderboard_config
    from .plans.steps import run_steps
    from .sources.schemas import POLL_SCHEMAS
    from .sources.tables import read_table
    tables = {name: read_table(spark, folder, name, schema) for name, schema in POLL_SCHEMAS.items()}
    return run_steps(spark, leaderboard_config(tables))["leaderboard"]


# --- user functions and learned suggestions ---------------------------------------

def apply_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """A registered row function over every current ballot: filled, blank and repeated picks, longest pick."""
    from .plans.user_functions import ballot_shapes
    return ballot_shapes(Poll.read(spark, folder).current)


def spelling_match_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested catalogue album for each voted spelling the catalogue lacks."""
    from .plans.learning import suggest_albums
    p = Poll.read(spark, folder)
    missing = p.votes.select("entry").join(p.catalogue.select("entry"), "entry", "left_anti")
    return suggest_albums(missing, p.catalogue)


def genre_from_voters(spark: SparkSession, folder: str) -> DataFrame:
    """A predicted genre family for each uncatalogued spelling, from who voted for it."""
    from .plans.learning import predict_families
    p = Poll.read(spark, folder)
    return predict_families(p.votes, p.albums, p.user_stats_by_family)


def voter_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Voters grouped by k-means over their family weight profiles."""
    from .plans.learning import taste_clusters
    p = Poll.read(spark, folder)
    # The taxonomy is small and fixed; its family names become the feature columns.
    families = [r.family for r in p.taxonomy.select("family").distinct().orderBy("family").collect()]
    return taste_clusters(p.user_stats_by_family, families)


# --- further analyses -----------------------------------------------------------

def family_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """How voters of each strongest family spread their catalogued votes over families."""
    return V.family_affinity(Poll.read(spark, folder).user_stats_by_family)


def curation_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Share of votes whose spelling is catalogued, per ingestion day."""
    return B.curation_progress(Poll.read(spark, folder).entries_full)


def origin_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """A sheet of countries with albums, votes and the best album's votes in each family, by configured steps."""
    from .plans.poll_steps import origin_sheet_config
    from .plans.steps import run_steps
    p = Poll.read(spark, folder)
    families = [r.family for r in p.taxonomy.where("family is not null").select("family").distinct().orderBy("family").collect()]
    return run_steps(spark, origin_sheet_config(p.album_stats_final, families))["origin_sheet"]


def word_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings and votes that each word occurs in, to notice misspelt names, by configured steps."""
    from .plans.poll_steps import word_votes_config
    from .plans.steps import run_steps
    spellings = Poll.read(spark, folder).spelling_totals.selectExpr("entry", "_n as nb_votes")
    return run_steps(spark, word_votes_config(spellings))["word_votes"]


# --- members and readers ----------------------------------------------------------

def album_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten albums for each member that they don't list, learned from all members' lists.

    Of members with five albums or more, the album they picked last is kept
    from the job, so that the share of members who are recommended it shows
    how good the recommendations are.
    """
    from .plans import recommend
    from .session import materialize
    from .sources.tables import read_table
    albums = Poll.read(spark, folder).stored_albums
    listed = materialize(recommend.listed_albums(read_table(spark, folder, "member_lists"), albums))
    return recommend.recommend(listed, recommend.hide_last(listed).where("not hidden"), albums)


def anonymised_release(spark: SparkSession, folder: str) -> DataFrame:
    """The current ballots with stand-ins for voter names, saved as a release of its own."""
    from .plans.release import publish
    return publish(Poll.read(spark, folder).current_of("username", *B.PICK_COLUMNS), output_store(spark, folder))


def representative_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard if voters had the tastes of the whole community, as members' lists show them; saved by name."""
    from .plans.representative import representative_leaderboard as weighed
    from .sources.tables import read_table
    p = Poll.read(spark, folder)
    albums, store = p.stored_albums, output_store(spark, folder)
    lists = read_table(spark, folder, "member_lists")
    voters = p.user_stats_by_family  # first: it stores the votes per spelling, which the leaderboard takes up
    store.write("representative_leaderboard", weighed(p.stored_current, p.album_stats, voters, lists, albums, p.rule))
    return store.read("representative_leaderboard")


# --- voters and curators: who changed, copied or misspelt what ----------------------

def ballot_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Each pick that was added, dropped or moved between one version of a ballot and the next."""
    from .plans.versions import ballot_edits as edits
    return edits(Poll.read(spark, folder).ballots)


def voters_in_span(spark: SparkSession, folder: str) -> DataFrame:
    """Different voters in every span of days, from saved daily summaries."""
    from .plans.turnout import save_and_answer
    return save_and_answer(Poll.read(spark, folder).ballots, output_store(spark, folder))


def misspelt_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Filed spellings one or two letters away from each spelling that needs curation."""
    from .plans.misspelling import misspelt_entries as misspelt
    p = Poll.read(spark, folder)
    return misspelt(C.needing_curation(p.votes, p.catalogue), p.catalogue)


def rank_certainty(spark: SparkSession, folder: str) -> DataFrame:
    """The range in which each album's rank would fall if the poll were held again."""
    from .plans.certainty import rank_ranges
    p = Poll.read(spark, folder)
    return rank_ranges(p.votes, p.stored_albums, p.album_stats)


def column_user_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly the leaderboard's albums share each number column, by a registered function of whole columns."""
    from .operators.udf import reduce_columns
    from .plans import user_functions as registered
    from .session import materialize
    stats = materialize(Poll.read(spark, folder).album_stats.select(*L.ALBUM_STATS_COLUMNS))
    return reduce_columns(stats, registered.gini.__name__)


def catalogue_draft(spark: SparkSession, folder: str) -> DataFrame:
    """All voted spellings grouped into albums without the curated list, as a first draft of one; saved by name."""
    from .plans.draft import draft_albums
    store = output_store(spark, folder)
    store.write("catalogue_draft", draft_albums(Poll.read(spark, folder).votes))
    return store.read("catalogue_draft")
