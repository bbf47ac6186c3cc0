"""Jobs over a folder of corpus tables, one for each operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import byte_pairs, collocations, decontaminate, language_id, language_model, line_dedup, quality, repeats, sentencepiece, simhash
from reelrank.llm import toxicity, whitening
from reelrank.llm import exact_dedup as digests
from reelrank.plans import storage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that nothing may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def piece_table(spark: SparkSession, model_file: str | None = None) -> DataFrame:
    """The pieces of ``model_file``, by default the one in the folder that TOKENIZER_DIR names."""
    return sentencepiece.piece_table(spark, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where(~held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))


def piece_encoding(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids, and the digest of the text decoded from them."""
    pieces = storage.stored(piece_table(spark, model_file), "pieces")
    encoded = sentencepiece.encode_documents(table(spark, folder, "documents"), pieces)
    decoded = sentencepiece.decode_documents(encoded, pieces)
    return decoded.select("doc_id", "n_pieces", "piece_ids", F.sha2("text", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three of four documents."""
    docs = table(spark, folder, "documents")
    found = language_id.identify(docs, docs.where(~held_out(4, 2)).select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like the documents labelled good than like the whole corpus."""
    good = table(spark, folder, "labels").where("quality = 1")
    return language_model.cross_entropy_difference(table(spark, folder, "documents"), good)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from three of four labels; 0.3 and above count as toxic."""
    labels = table(spark, folder, "labels").where(~held_out(4, 2)).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.score(table(spark, folder, "documents"), labels)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, learnt from two of three labels; 0.5 and above count as good."""
    found = quality.score(table(spark, folder, "documents"), quality_labels(spark, folder))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, from a new digest index."""
    index = digests.open_index(spark, f"digests_{uuid.uuid4().hex}", storage.new_folder(spark, "digest-index"))
    return digests.add_documents(table(spark, folder, "documents"), index)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest document its near copies reach."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and the digest of the text left without repeated lines."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte counts and the digest of what is left without passages of earlier documents."""
    cut = repeats.cut_repeats(table(spark, folder, "documents"))
    n_bytes = (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes")
    return cut.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles that the document holds."""
    return decontaminate.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_encoding(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's number of tokens, and the digests of its token ids and of the text decoded from them."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Stored, so that encoding ends before decoding begins: together they need two Python workers for every core.
    encoded = storage.stored(byte_pairs.encode_documents(table(spark, folder, "documents"), file), "token-ids", "zstd")
    decoded = byte_pairs.decode_documents(encoded, file)
    # JSON lists numbers with commas between them, at less than half the cost of casting each number to a string.
    listed = F.substring(F.substring_index(F.to_json("token_ids"), "]", 1), 2, 2**31 - 1)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight principal components of them all."""
    return whitening.whitened_components(table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases that stand out, best first."""
    return collocations.collocations(table(spark, folder, "documents"))
