"""The corpus pipeline: from raw documents to token files.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  Its result is written as
Parquet and read again as the next stage's ``docs``, so a stage starts from stored rows with known
sizes, and a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.llm import stages
from hourwise.llm.storage import stored
from hourwise.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.drop_near_duplicates),
    ("benchmark decontamination", stages.drop_contaminated),
    ("source mixing", stages.mix_sources),
    ("token files", stages.write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; the result reports what the token files hold."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage-" + name.replace(" ", "-"))
    return docs
