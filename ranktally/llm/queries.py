"""The corpus operators applied to whole tables: one function of (spark, folder) per query.

The folder holds Parquet tables ``documents``, ``pages``, ``embeddings``;
vocabularies are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, shared_dir
from . import byte_bpe, copies, language, mixing, quality, repeats, resampling, secrets, simhash, topk, vectorcodes, warc


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives with revisits for repeated payloads, and what the archives hold."""
    archives = warc.write_archives(table(spark, folder, "pages"), shared_dir(spark))
    return warc.read_archives(archives, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 35-word passages that occur more than once."""
    return repeats.remove_repeats(table(spark, folder, "documents"), window=35).drop("kept")


def copies_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without all strings of 200 bytes that occur more than once."""
    cut = copies.remove_copies(table(spark, folder, "documents"), window=200, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, set aside to measure how well languages are told apart."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from the documents that aren't held out."""
    documents = table(spark, folder, "documents")
    learnt = language.learn(documents.where(~held_out(F.col("doc_id"))))
    return language.identify(documents, learnt).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), "margin")).alias("score"), "sure")


def source_weights(documents: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 and so on over the sources in order, null last; heavy sources fade out, light ones come in."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # a row a source
    weight = F.array(*map(F.lit, (3.0, 1.0, 2.0)))[F.pmod(place, F.lit(3))]
    tilt = F.array(*map(F.lit, (0.5, -0.5, 0.0)))[F.pmod(place, F.lit(3))]
    return documents.select("source").distinct().select("source", (weight * (1 + tilt)).alias("start"), (weight * (1 - tilt)).alias("end"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, and when first."""
    documents = table(spark, folder, "documents")
    mixed = mixing.mix(documents, source_weights(documents), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"),
                        F.array_min("positions").alias("first_position"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin([rule.kind for rule in secrets.BASE_RULES]))
    return found.select("doc_id", *[number(rule.kind).alias(f"n_{rule.kind}") for rule in secrets.BASE_RULES],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def whole_numbers(embeddings: DataFrame, factor: int) -> DataFrame:
    """Embeddings without null or non-finite components, their components multiplied by ``factor`` and floored."""
    sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return embeddings.where(sound).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = whole_numbers(table(spark, folder, "embeddings"), 1024).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return topk.nearest(vectors, "id % 100 = 0").select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codes of 16 entries, its error, and the error of all vectors with its label."""
    coded, books = vectorcodes.compress(whole_numbers(table(spark, folder, "embeddings"), 4096), parts=8, entries=16, rounds=6,
                                        key="vec_id", vector="embedding")
    digits = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    errors = materialize(coded.select("vec_id", "label", digits.alias("code"), F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error")))
    # Stored, so that Spark can split a label with many vectors.
    by_label = materialize(errors.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return errors.join(by_label, F.col("label").eqNullSafe(F.col("same"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the texts of ``benchmark``."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, longest=1, seed=2024)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's words and lines, its tokenizer fertility, and whether it is kept."""
    documents = table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = materialize(quality.measure(documents, vocabulary("piece_bpe_32k.model")).drop("text"))
    return quality.judge(measured).select("doc_id", "quality.*", "base_failed", "kept")
