"""Raw documents to packed training sequences, stage by stage.

Each stage gets everything that its predecessor kept, written as Parquet and
read again, so a failed run can be taken up at the last table written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.exact_copies import drop_exact_copies
from kestrel.llm.mixing import mixed_documents
from kestrel.llm.near_copies import drop_near_copies
from kestrel.llm.packing import default_tokenizer, pack_pieces, token_pieces
from kestrel.llm.quality import drop_low_quality, train_quality_model
from kestrel.session import work_folder
from kestrel.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the tokenised documents, token ids included, with their places in training sequences."""
    return pack_pieces(token_pieces(docs, default_tokenizer(), with_ids=True))


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
