"""The corpus operators applied to whole tables; each query takes (spark, data_dir)."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.alignment import TokenizerPair, align_tokens
from scorewright.llm.byte_pairs import encode_texts, parse_ranks
from scorewright.llm.decontamination import find_benchmark_items
from scorewright.llm.exact_dedup import exact_duplicates
from scorewright.llm.language import fit_tagger, predict_language
from scorewright.llm.likelihood import score_likelihood
from scorewright.llm.line_dedup import remove_repeated_lines
from scorewright.llm.main_text import extract_main_text
from scorewright.llm.quality import score_quality
from scorewright.llm.resampling import resample
from scorewright.llm.sharding import assign_shards
from scorewright.llm.url_filter import judge_urls
from scorewright.session import ensure_checkpoint_dir
from scorewright.sources.tables import table_path

QUALITY_THRESHOLD = 0.3

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _fold(doc_id, folds: int):
    """Stable fold of a document: CRC-32 of its id as text (null ids are in no fold)."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(docs["doc_id"], 4) == 2, F.lit(False))
    model, languages = fit_tagger(docs.where(~held_out))
    fold = F.coalesce(_fold(F.col("doc_id"), 4) == 2, F.lit(False))
    return predict_language(docs, model, languages).select(
        "doc_id", fold.alias("held_out"), "lang_pred", "score"
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels to learn from: four of five folds, so that the last one can measure the result."""
    labels = _read(spark, data_dir, "labels")
    return labels.where(_fold(labels["doc_id"], 5) != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labels."""
    scored = score_quality(_read(spark, data_dir, "documents"), quality_labels(spark, data_dir))
    return scored.select(
        "doc_id",
        F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training shard of every document."""
    docs = _read(spark, data_dir, "documents")
    return assign_shards(docs, ["doc_id"], SHARDS, spread=["text"]).select("doc_id", "slot", "shard")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that is kept."""
    return exact_duplicates(_read(spark, data_dir, "documents"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many were removed."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed_col="lines_removed")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of the whole corpus."""
    return score_likelihood(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they cover."""
    return find_benchmark_items(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def byte_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of byte_bpe_50k.tiktoken in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return parse_ranks(lines.read())


def _ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of token ids as little-endian unsigned 32-bit integers."""
    values, cuts = ids.values.to_numpy().astype("<u4"), ids.offsets.to_pylist()
    return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])], pa.string())


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    encoded = encode_texts(_read(spark, data_dir, "documents"), byte_vocabulary())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_ids_digest, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_pair(folder: str | None = None) -> TokenizerPair:
    """byte_bpe_50k.json and piece_bpe_32k.model in `folder`, by default the one that TOKENIZER_DIR names."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as content:
            files.append(content.read())
    return TokenizerPair(*files)


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the corpus."""
    aligned = align_tokens(_read(spark, data_dir, "documents"), tokenizer_pair(), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
