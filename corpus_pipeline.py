"""From raw documents to training shards, in five stages.

Each stage takes the documents its predecessor kept and a tables folder, and
returns a DataFrame; it is written as Parquet and read back for the next. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.batches import written
from stratum.llm.decontamination import find_passages
from stratum.llm.language import UNDETERMINED, identify_language, train_language_model
from stratum.llm.mixing import mix_sources
from stratum.llm.neardup import similar_groups
from stratum.llm.sharding import shard_in_order
from stratum.sources.tables import read_table


# The least posterior probability with which a text is in a known language.
MIN_LANGUAGE_SCORE = 0.5


def _apart(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows as the struct ``document``, beside the columns that a stage
    reads, so that no column of the table can clash with those that it adds."""
    return docs.select(F.struct("*").alias("document"), *columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts in no language: absent ones, those without a letter and
    those that the model gives no language more than half a chance. Where no
    document names its language, every text with a letter stays."""
    model = train_language_model(docs, "text", "lang", "doc_id")
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_language(_apart(docs, "text"), "text", model)
    return found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the smallest id of each group of near-duplicates: texts linked by
    a similarity of 0.8 or more between sets of five-word shingles. Rows equal
    in id and text count once."""
    groups = written(similar_groups(docs, "doc_id", "text", words=5, percent=80), "copies")
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = written(repeated.join(copies, "doc_id", "left_anti").select(F.col("doc_id").alias("_id")), "repeated")
    # Written, both have a known size: while they are small, no document passes
    # a shuffle but those whose id is repeated.
    others = written(copies.select(F.col("doc_id").alias("_id")).unionByName(repeated), "others")
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    return docs.join(others, same, "left_anti").unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or
    all of a shorter one."""
    found = find_passages(_apart(docs, "text"), "text", read_table(spark, tables_dir, "benchmark"), "item_id", "text")
    return found.filter("passages.n_hit = 0").select("document.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Stores the documents in the order of a mixture, in which every source
    keeps its weight, the square root of its size, at any point."""
    mixed = mix_sources(_apart(docs, "source", "doc_id"), "source", "doc_id")
    return mixed.repartitionByRange("mix_slot", "mix_row").sortWithinPartitions("mix_slot", "mix_row").select("document.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the mixture, in its stored order, into eight shards of nearly
    equal size. Adds ``shard`` and ``slot``, the place in the shard."""
    return shard_in_order(docs, "text", 8)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source mixture", mix_by_source),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shards of the documents table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
