"""One function per job over the stored text tables, ``(spark, tables_dir) -> DataFrame``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import bpe, clusters, decontamination, language, licences, likelihood, neighbours, quality, secrets, sharding, simhash
from roadpulse.llm.sampling import held_out


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether it passes."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = quality.learn(docs, table(spark, root, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: how many of the basic kinds, their fingerprint, and the list of all."""
    found = secrets.find_secrets(table(spark, root, "documents").select("doc_id", "text"))
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    basic = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(secrets.span_list(basic), 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, root, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded as token ids and decoded again, with fingerprints of both."""
    coded = table(spark, root, "documents").select("doc_id", bpe.round_trip(F.col("text"), bpe.read_vocabulary()).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("coded.ids", " "), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return licences.find_licences(table(spark, root, "documents"), licences.known_licences(spark))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, predicted from its text."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.predict(F.col("text"), language.learn(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 8 shards whose row counts differ by one at most."""
    sized = table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(sized, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many of every document's words stand in benchmark phrases, and of which items."""
    found = decontamination.find_benchmark(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in 8 clusters, with exact distances to their centroids."""
    found = clusters.cluster(table(spark, root, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-10 probability under a piece model and a word model, learned from nine tenths of them."""
    apart = lambda: held_out(F.col("doc_id"), 10)
    found = likelihood.score_texts(table(spark, root, "documents"), ~apart(), likelihood.read_pieces())
    return found.select("doc_id", apart().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
