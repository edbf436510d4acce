"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns a DataFrame. ``run`` writes each result
as Parquet before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from carrinho.llm import decontamination, language_id, near_duplicates, packing, site_quality
from carrinho.llm.encoding import tokenizer_path
from carrinho.session import new_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters go."""
    return language_id.keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text and source speak for their quality."""
    return site_quality.keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and its place in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents`` and return the last one's result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
