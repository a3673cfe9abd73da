"""From raw documents to packed training sequences, in four stages.

Every stage takes the documents that the stage before it kept, as a table on
shared storage, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonal.llm.batches import small_batches
from zonal.llm.near_duplicates import keep_one_of_each_class
from zonal.llm.packing import pack_documents
from zonal.llm.pseudonyms import pseudonymise_documents
from zonal.llm.quality import keep_good_documents
from zonal.llm.tables import read_table
from zonal.session import stored


def reject_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or are outliers of their language and source."""
    small_batches(spark)
    return keep_good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    small_batches(spark)
    return keep_one_of_each_class(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data.

    ``spark.zonal.pseudonyms.key`` names the secret key, to link values with those of other runs.
    """
    return pseudonymise_documents(docs, spark.conf.get("spark.zonal.pseudonyms.key", None))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_outliers),
    ("near duplicates", remove_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing the result of each before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
