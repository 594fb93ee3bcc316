"""Corpus jobs over the tables of a data folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.bpe import BytePairCodec, read_ranks
from cardsieve.llm.exact_search import exact_top
from cardsieve.llm.language import CrossParser, labelled_sample, language_of
from cardsieve.llm.lexical import ranked_search
from cardsieve.llm.lines import repeated_lines
from cardsieve.llm.mixing import SourceMix, cycled_weights
from cardsieve.llm.pieces import PieceCodec
from cardsieve.llm.pii import KINDS, personal_data, spans_text
from cardsieve.llm.posting_lists import approximate_top
from cardsieve.llm.simhash import near_duplicates
from cardsieve.llm.urls import UrlRule, judge_urls
from cardsieve.llm.vectors import usable_vectors
from cardsieve.plans.tables import read_table
from cardsieve.session import bound_text_batches


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_text_batches(spark)
    return read_table(spark, data_dir, "documents")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: a mix of all documents' sources at weights 5, 2 and 1 in turn."""
    mix = SourceMix(documents(spark, data_dir), cycled_weights(5, 2, 1))
    return mix.taken().select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_removed, removed``: per document, the lines that match an earlier line of any document."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id").join(repeated_lines(docs), "doc_id", "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return found.select(
        "doc_id",
        F.size(removed).cast("long").alias("n_removed"),
        removed.alias("removed"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: groups of documents whose SimHash differs in at most 4 of 64 bits."""
    found = near_duplicates(documents(spark, data_dir), shingle_words=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which no language model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document, learnt from those not held out."""
    docs = documents(spark, data_dir)
    parser = CrossParser(labelled_sample(docs.where(~is_held_out(F.col("doc_id")))))
    found = docs.select("doc_id", language_of(F.col("text"), parser).alias("found"))
    return found.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """The 50k-token vocabulary of ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return BytePairCodec(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def token_digests(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: each text encoded, and decoded from its ids."""
    both = docs.select("doc_id", codec.encode_and_decode(F.col("text")).alias("both"))
    return both.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document under byte-level BPE."""
    return token_digests(documents(spark, data_dir), byte_pair_codec())


def piece_codec(tokenizer_dir: str | None = None) -> PieceCodec:
    """The 32k-piece model of ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return PieceCodec(model.read())


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: each text as SentencePiece ids, and decoded from them."""
    codec = piece_codec()
    ids = documents(spark, data_dir).select("doc_id", codec.encode(F.col("text")).alias("ids"))
    both = ids.select("doc_id", "ids", codec.decode(F.col("ids")).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 20 largest inner products of every 20th embedding, in steps of 1/64."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), lambda x: F.floor(x * 64))
    return exact_top(vectors, vectors.where("vec_id % 20 = 0"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 20 nearest embeddings found for every 20th one; zero vectors take no part."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings")).where(F.exists("vector", lambda x: x != 0))
    return approximate_top(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, rank, doc_id, score``: the 50 documents that match the words of each benchmark item best."""
    return ranked_search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


URL_RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict``: every page by URL_RULES, or by its host's links."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts of e-mail, IP, card and phone numbers, a digest of their places, and all places found."""
    found = personal_data(documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS[:4]),
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
