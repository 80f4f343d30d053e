"""Reports that each apply one operator to all documents or embeddings in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm.byte_bpe import encode_documents
from airside.llm.corpus import (
    is_held_out,
    sample_labelled_texts,
    read_table,
    resolve_tokenizer_path,
)
from airside.llm.decontamination import MIN_WORDS, flag_contamination
from airside.llm.fingerprints import with_fingerprints
from airside.llm.language import (
    MAX_LANGUAGES,
    MAX_PASSAGES,
    identify_languages,
    train_dictionaries,
)
from airside.llm.manifest import write_manifest
from airside.llm.minhash import MinHash
from airside.llm.near_duplicates import near_duplicate_groups
from airside.llm.quality import MAX_POSITIVES, score_corpus
from airside.llm.secret_samples import samples_from_corpus
from airside.llm.secret_scan import (
    MODEL_CANDIDATE_RULE,
    RULES,
    find_secrets,
    train_secret_model,
)
from airside.llm.simhash import simhash_groups
from airside.llm.token_counts import length_histogram, with_token_counts
from airside.llm.token_files import read_token_files, write_token_files
from airside.llm.toxicity import MAX_CHARACTERS, score_toxicity, train_toxicity_model
from airside.llm.whitening import fit_whitening, whiten
from airside.sources.documents import repartition_for_decoding
from airside.sources.literals import literal_array
from airside.storage import generate_temp_path

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
END_ID = 2

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3

# Maximum number of labelled documents used to train the toxicity models.
MAX_TOXICITY_LABELS = 15_000


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, per-pattern counts and a digest of pattern matches."""
    docs = repartition_for_decoding(read_table(spark, data_dir, "documents"))
    model = train_secret_model(samples_from_corpus(docs))

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(*kinds: str) -> Column:
        labels = F.transform(
            filter_secrets(*kinds),
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    rule_kinds = [rule.kind for rule in RULES]
    return find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(*rule_kinds), 256).alias("base_sha256"),
        format_spans(*rule_kinds, MODEL_CANDIDATE_RULE.kind).alias("spans"),
    )


def token_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length and report how much each context limit would retain."""
    docs = repartition_for_decoding(read_table(spark, data_dir, "documents"))
    return length_histogram(
        with_token_counts(docs, resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir))
    )


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    docs = repartition_for_decoding(read_table(spark, data_dir, "documents"))
    return near_duplicate_groups(docs, MinHash(percent))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that its containment in other texts can be measured later."""
    docs = repartition_for_decoding(read_table(spark, data_dir, "documents"))
    return with_fingerprints(docs).select("doc_id", "fingerprint")


def sample_trusted_texts(
    docs: DataFrame, data_dir: str, max_positives: int = MAX_POSITIVES
) -> DataFrame:
    """Sample texts from documents labelled as high quality, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    return sample_labelled_texts(
        docs, labels.filter("quality = 1"), "quality", max_positives
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_positives: int = MAX_POSITIVES
) -> DataFrame:
    """Score each document's quality and predict its label."""
    docs = read_table(spark, data_dir, "documents")
    positives = sample_trusted_texts(docs, data_dir, max_positives)
    scored = score_corpus(positives, repartition_for_decoding(docs), max_positives)
    return _predictions(scored.select("document.doc_id", "score"), MIN_QUALITY)


def benchmark_leaks(
    spark: SparkSession, data_dir: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Flag documents that contain a passage from the ``benchmark`` table."""
    docs = repartition_for_decoding(read_table(spark, data_dir, "documents"))
    flagged = flag_contamination(
        docs, read_table(spark, data_dir, "benchmark"), min_words
    )
    return flagged.select("doc_id", "contaminated", "n_items")


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    max_labels: int = MAX_TOXICITY_LABELS,
    max_characters: int = MAX_CHARACTERS,
) -> DataFrame:
    """Score each document's toxicity and predict its label."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = train_toxicity_model(
        sample_labelled_texts(docs, labels, "toxic", max_labels), max_characters
    )
    return _predictions(
        score_toxicity(repartition_for_decoding(docs), model), MIN_TOXICITY
    )


def languages(
    spark: SparkSession,
    data_dir: str,
    passages: int = MAX_PASSAGES,
    max_languages: int = MAX_LANGUAGES,
) -> DataFrame:
    """Predict each document's most likely language and mark ambiguous predictions."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = train_dictionaries(
        docs.filter(~is_held_out()), passages, max_languages
    )
    return identify_languages(repartition_for_decoding(docs), dictionaries).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "accepted_lang",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    docs = repartition_for_decoding(read_table(spark, data_dir, "documents"))
    ranks_path = resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir)
    encoded = encode_documents(docs, ranks_path, decode_as="decoded")
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files to a new folder and return an index of their contents."""
    folder = folder or generate_temp_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, folder, resolve_tokenizer_path(WORD_BPE, tokenizer_dir), END_ID
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(packed_ids) AS ids_crc32"
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Return each embedding's whitened values on the top components, with explained variance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, components)
    whitened = whiten(embeddings, model).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return whitened.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.centre.count).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("col").alias("whitened"),
        literal_array(model.explained, "double")[F.col("pos")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def simhash_duplicates(
    spark: SparkSession, data_dir: str, max_bits: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Return each document's SimHash and its near-duplicate group by Hamming distance."""
    docs = repartition_for_decoding(read_table(spark, data_dir, "documents"))
    groups = simhash_groups(docs, max_bits, shingle_words)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def manifest_proofs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a Merkle manifest to a new folder and return each document's inclusion proof."""
    return write_manifest(read_table(spark, data_dir, "documents"), folder).proofs()


REPORTS = (
    secret_spans,
    token_histogram,
    near_duplicates,
    fingerprints,
    quality_scores,
    benchmark_leaks,
    toxicity_scores,
    languages,
    bpe_round_trip,
    token_file_index,
    whitened_embeddings,
    simhash_duplicates,
    manifest_proofs,
)


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
