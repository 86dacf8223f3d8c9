"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

    python corpus_pipeline.py CORPUS_DIR RESULT_DIR

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet under
`spark.checkpoint.dir`, so losing an executor recomputes at most one stage. All stages except the
last preserve their input columns, regardless of name, and empty input produces empty output. Texts
are never truncated. Thresholds are inclusive: a value exactly at a quality limit passes, and a
similarity exactly at the threshold counts as a near-duplicate.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.llm import host_rules
from shareledger.llm.bpe import Tokenizer
from shareledger.llm.jaccard_join import JaccardJoin
from shareledger.llm.jobs import QUALITY_THRESHOLD, SOURCE_WEIGHTS, read_table
from shareledger.llm.mixing import Corpus
from shareledger.llm.quality_classifier import QualityClassifier
from shareledger.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and entire sources where most texts fail."""
    return host_rules.keep_passing(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on `docs`, then drop low-quality documents and those with no words."""
    return QualityClassifier.fit(docs).keep_good(docs, threshold=QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Texts with no words aren't clustered."""
    return JaccardJoin(docs).one_of_each()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights. Null counts as a source."""
    corpus = Corpus(docs)
    return corpus.mix(corpus.plan(corpus.weights_in_turn(SOURCE_WEIGHTS)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates. Null or empty texts produce no token ids."""
    encoded = docs.select(
        "doc_id", "source", Tokenizer.load(spark).encode("text").alias("ids")
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    corpus_dir, result_dir = sys.argv[1:]
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, corpus_dir).write.parquet(result_dir)
