"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder that holds documents, pages,
embeddings and benchmark as Parquet, and returns one row for each input row.
Long results such as spans and token ids are summarised by digests, so that
two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (byte_bpe, decontamination, embedding_duplicates, language, line_dedup, near_duplicates,
                           ngram_model, personal_data, secrets, token_files, web_pages)
from pricelens.session import fresh_folder


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def _span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the main kinds, a digest of their spans, and all spans as text."""
    of = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    main = F.filter("spans", lambda x: x.kind.isin(*kinds))
    return found.select("doc_id", *map(of, kinds), F.sha2(_joined(main), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents: assignments, access keys, long hex strings and known token formats."""
    return _span_digests(secrets.find_secrets(_read(spark, data_dir, "documents")), ("assign", "access", "hex"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_duplicates.near_duplicate_vectors(_read(spark, data_dir, "embeddings"), cosine=0.9)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten words or more of a benchmark item, and how many words."""
    found = decontamination.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and check what they hold."""
    folder = fresh_folder(spark, "token-files")
    index = token_files.write_token_files(_read(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(index, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with a byte-level BPE vocabulary and decode them again."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(_read(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), size=4)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, payment cards, phone and account numbers in all documents."""
    found = personal_data.find_personal_data(_read(spark, data_dir, "documents"))
    return _span_digests(found, ("email", "ip", "card", "phone"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document already has, equal or similar."""
    shorter = line_dedup.remove_repeated_lines(_read(spark, data_dir, "documents"))
    return shorter.select("doc_id", "text", F.size(F.split("text", "\n")).cast("long").alias("n_lines"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, without its site's template."""
    found = web_pages.extract_text(_read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under an n-gram model that never saw a seventh of them."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = ngram_model.train(docs.filter(~held_out))
    return ngram_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
