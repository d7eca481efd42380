"""Ready-to-run jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancraft.llm.exact_duplicates import exact_duplicates
from plancraft.llm.fill_middle import fill_in_middle_parts, original_text
from plancraft.llm.mixing import mix_plan
from plancraft.llm.near_duplicates import near_duplicates
from plancraft.llm.passages import shared_passages
from plancraft.llm.pieces import decode_ids, encode_texts, read_model
from plancraft.llm.repetition import repetition_report
from plancraft.llm.secret_scan import secret_report
from plancraft.llm.surrogates import replace_private
from plancraft.llm.texts import read_documents
from plancraft.llm.toxicity import fit, toxicity_scores
from plancraft.llm.url_rules import judge_urls
from plancraft.llm.vector_duplicates import near_vectors
from plancraft.llm.whitening import complete, fit as fit_whitening, identity_error, whiten


#: Key of the surrogates; a deployment passes its own secret to ``replace_private``.
SURROGATE_KEY = b"surrogates of the example job"


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    return replace_private(read_documents(spark, root), SURROGATE_KEY)


def mix_of_sources(spark: SparkSession, root: str) -> DataFrame:
    return mix_plan(read_documents(spark, root))


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return repetition_report(read_documents(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicates(read_documents(spark, root))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    return secret_report(read_documents(spark, root))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    docs = read_documents(spark, root)
    return toxicity_scores(docs, fit(docs, spark.read.parquet(f"{root}/labels.parquet")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(read_documents(spark, root), n=4)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    return shared_passages(read_documents(spark, root))


def default_piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to the same text."""
    model = read_model(model_path or default_piece_model())
    coded = encode_texts(read_documents(spark, root).select("doc_id", "text"), model)
    return coded.select("doc_id", "token_ids", decode_ids(coded["token_ids"], model).eqNullSafe(coded["text"]).alias("round_trip"))


def texts_with_moved_middle(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the new and the restored text."""
    parts = fill_in_middle_parts(read_documents(spark, root))
    return parts.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def embeddings_whitened(spark: SparkSession, root: str) -> DataFrame:
    """Every complete embedding in whitened coordinates, one row per vector and component."""
    vectors = complete(spark.read.parquet(f"{root}/embeddings.parquet"))
    model = fit_whitening(vectors)
    rows = vectors.select("vec_id", whiten(F.col("embedding"), model).alias("_w")).select("vec_id", "_w.*")
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id",
        (F.col("_at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        # Exact as a decimal at any size; the long is null where it would not fit.
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("_at")).alias("explained"),
        F.lit(identity_error(rows)).alias("identity_error"),
    )


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 and more."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
