"""From raw documents to packed training sequences, stage by stage.

Poor documents go, one of each group of near copies stays, personal data is
masked, sources are mixed to their target weights, and what is left is packed
into sequences. Each stage works on all that the one before it kept; its result
is written to the shared folder and read back, so a lost executor costs no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.mixing import mixed_documents
from orderlake.llm.near_copies import without_near_copies
from orderlake.llm.packing import packed_sequences
from orderlake.llm.private_data import masked_documents
from orderlake.llm.quality_rules import keep_good_documents
from orderlake.llm.stored import stored
from orderlake.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the fixed rules or the rules learned from the quality labels reject."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are alike to 0.8 or more."""
    return without_near_copies(docs, size=5, percent=80)


def masked_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return masked_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into full sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("private data", masked_private_data),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
