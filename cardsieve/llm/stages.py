"""The stages of the corpus preparation; each works on all the documents that it is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.language import UNDETERMINED, CrossParser, labelled_sample, language_of
from cardsieve.llm.lines import repeated_lines, without_lines
from cardsieve.llm.mixing import SourceMix, cycled_weights
from cardsieve.llm.queries import byte_pair_codec, token_digests
from cardsieve.llm.simhash import near_duplicates
from cardsieve.session import bound_text_batches, stored


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in a language, which ``lang`` then names; those without a letter go.

    If no document is labelled, there is nothing to learn from, and ``lang`` stays as it is.
    """
    bound_text_batches(spark)
    parser = CrossParser(labelled_sample(docs))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not parser.languages:
        return docs.where(has_letter)
    found = docs.select(F.struct("*").alias("row"), language_of(F.col("text"), parser)["lang"].alias("found"), has_letter.alias("has_letter"))
    kept = found.where((F.col("found") != UNDETERMINED) | F.col("has_letter"))  # documents may be labelled as undetermined
    return kept.select(F.col("row").withField("lang", F.col("found")).alias("row")).select("row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, n``: ids may be null or repeated, so a number tells the rows apart.

    The rows are stored because another read could number them anew.
    """
    return stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("n")), "numbered")


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the length of the text that is left."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every row, without the lines that match an earlier line of any row; a null text stays null."""
    rows = _numbered(docs)
    removed = repeated_lines(rows.select(F.col("n").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "n")
    rows = rows.join(removed, "n", "left")
    text = without_lines(F.col("row.text"), F.col("removed"))
    return _counted(rows.select(F.col("row").withField("text", text).alias("row")).select("row.*"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; null comes last."""
    rows = _numbered(docs)
    key = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("id"), "n")
    found = near_duplicates(rows.select(key.alias("doc_id"), F.col("row.text").alias("text")))
    first = found.where("doc_id.n = component_id.n").select("doc_id.n")
    return rows.join(first, "n", "left_semi").select("row.*")


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' sources at weights 5, 2 and 1 in turn; a document used more than once has as many rows.

    Texts stay whole. Those without a word are never taken.
    """
    return _counted(SourceMix(docs, cycled_weights(5, 2, 1)).documents())


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of every row; a null text counts as empty."""
    bound_text_batches(spark)
    return token_digests(docs, byte_pair_codec())
