"""Jobs that run each corpus operator over a full table with production settings.

A corpus directory contains `documents` (doc_id, text, source), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding), each as `<table>.parquet`. The jobs return one compact row per
input row, for validation or joining back to the input; the operators themselves return the texts,
ids and files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.jobs.defaults import RUN_TIME
from shareledger.llm import host_rules, main_text, sharding, url_filter, warc
from shareledger.llm.bpe import Tokenizer
from shareledger.llm.jaccard_join import JaccardJoin
from shareledger.llm.minhash_dedup import MinHashDedup
from shareledger.llm.mixing import Corpus
from shareledger.llm.neighbours import NeighbourIndex
from shareledger.llm.periodic_runs import find_runs
from shareledger.llm.quality_classifier import QualityClassifier
from shareledger.llm.url_filter import Rule
from shareledger.operators.joins import join_summary
from shareledger.sources.scratch import materialize, new_scratch_path

SITE_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
QUALITY_THRESHOLD = 0.5
NEIGHBOURS = 20
QUERY_STRIDE = 20
SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors_df = read_table(spark, corpus_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return (
        NeighbourIndex(vectors_df)
        .search(queries_df, NEIGHBOURS)
        .withColumnRenamed("id", "vec_id")
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, labelled by its lowest id."""
    jaccard_join = JaccardJoin(read_table(spark, corpus_dir, "documents"))
    return jaccard_join.components().withColumnRenamed("id", "doc_id")


def archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's payload metadata."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, corpus_dir, "pages"), archive_dir, RUN_TIME)
    payload = F.struct(
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records_df = materialize(
        warc.read_archives(spark, archive_dir).select(
            "record_id", "record_type", "page_id", "refers_to", payload.alias("payload")
        )
    )
    is_response = F.col("record_type") == "response"
    responses_df = records_df.filter(is_response)
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original"),
        "payload",
    ).distinct()
    revisits_df = join_summary(
        records_df.filter(~is_response).drop("payload"),
        originals_df,
        "refers_to",
        "left",
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "page_id", "payload.*", "record_type", F.col("original").alias("refers_to")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality probability, learned without labels, and a `kept` flag."""
    documents_df = read_table(spark, corpus_dir, "documents")
    scored_df = documents_df.select(
        "doc_id", QualityClassifier.fit(documents_df).score("text").alias("score")
    )
    return scored_df.withColumn("kept", F.col("score") >= QUALITY_THRESHOLD)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each URL by its site `rule`, falling back to a host blocklist `pattern`."""
    rules = url_filter.create_rule_table(
        spark, SITE_RULES + url_filter.BLOCKED_HOST_RULES
    )
    evaluated_df = url_filter.apply_url_rules(
        read_table(spark, corpus_dir, "pages"), rules
    )
    is_site_rule = F.col("judged.priority") >= 0
    return evaluated_df.select(
        "page_id",
        "judged.host",
        "judged.path",
        F.when(is_site_rule, F.col("judged.rule")).alias("rule"),
        "judged.verdict",
        F.when(~is_site_rule, F.col("judged.rule")).alias("pattern"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix the size of the corpus."""
    corpus = Corpus(read_table(spark, corpus_dir, "documents"))
    return corpus.allocation(
        corpus.plan(corpus.weights_in_turn(SOURCE_WEIGHTS))
    ).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, co-locating identical texts."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    metadata_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    sharded_df = sharding.assign_shards(
        metadata_df,
        SHARDS,
        group=F.col("digest"),
        size=F.col("size"),
        order=F.col("doc_id"),
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "place.*",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = main_text.extract_main_text(read_table(spark, corpus_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    tokenizer = Tokenizer.load(spark)
    documents_df = read_table(spark, corpus_dir, "documents")
    return documents_df.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and verdict, using `source` as the host."""
    verdicts_df = host_rules.build_verdict_table(
        read_table(spark, corpus_dir, "documents")
    )
    return verdicts_df.select(F.col("key").alias("doc_id"), "verdict.*")


def close_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of word trigrams and flag the ones to keep."""
    dedup = MinHashDedup(
        read_table(spark, corpus_dir, "documents"), width=3, percent=85
    )
    return dedup.components().withColumnRenamed("id", "doc_id")


def summarize_runs(documents_df: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, breaking ties by earliest start.

    The full list of runs and the text with its runs collapsed are returned as SHA-256 digests.
    """
    runs = F.col("repetition.runs")
    runs_by_length = F.transform(
        runs, lambda run: F.struct(-run["length"], run.alias("run"))
    )
    lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    summary_df = find_runs(documents_df).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        F.array_min(runs_by_length).run.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("repetition.collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * longest.length div longest.period").alias(
        "exponent_milli"
    )
    return summary_df.select(
        "doc_id", "n_runs", "longest.*", exponent, "runs_sha256", "collapsed_sha256"
    )
