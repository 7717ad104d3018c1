"""From raw documents to token ids: each stage works on what the one before kept.

``STAGES`` lists (name, function); a function takes (spark, docs, tables_dir) and returns a DataFrame. All but
the last return the columns of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import bpe, decontamination, quality, secrets, simhash
from roadpulse.llm.jobs import table
from roadpulse.workspace import stage


def recount(docs: DataFrame) -> DataFrame:
    """n_chars follows the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def reject_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.keep_good(docs, table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, the document of smallest doc_id stays."""
    return simhash.keep_one(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Contaminated documents lose the benchmark's passages; those that held nothing else go."""
    return recount(decontamination.remove_benchmark(docs, table(spark, root, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Secrets are replaced by the name of their kind."""
    return recount(secrets.redact_secrets(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts become token ids: (doc_id, lang, source, ids, n_tokens)."""
    encoded = docs.select("doc_id", "lang", "source", bpe.token_ids(F.col("text"), bpe.read_vocabulary()).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", reject_junk),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scan", mask_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written before the next one reads it."""
    docs = table(spark, root, "documents")
    for name, work in STAGES[:-1]:
        docs = stage(work(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
