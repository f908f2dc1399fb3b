"""Entry points that apply one operator to a whole table and return a compact summary of each row.

Texts, token ids and spans are summarised as SHA-256 digests in lower-case hex, which is enough to compare two
runs. The underlying operators return the full data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    collocations,
    inner_products,
    lempel_ziv,
    merkle,
    mixing,
    pii,
    ppm,
    quality,
    simhash,
    suffix_array,
    unigram,
    urls,
    vector_dedup,
)
from tallyhouse.llm.columns import document_key, variant_hash
from tallyhouse.llm.staging import staged
from tallyhouse.llm.tables import (
    DOCUMENTS,
    EMBEDDINGS,
    LABELLED_EMBEDDINGS,
    LABELS,
    PAGES,
    URL_RULES,
    read,
)
from tallyhouse.sources.scratch import materialize

# Site- and section-level rules, which take precedence over the general blocklist.
SITE_PRIORITY = 1
SITE_RULES = (
    urls.Rule("allow", "org", "/", SITE_PRIORITY),
    urls.Rule("block", "example.org", "/es/", SITE_PRIORITY),
    urls.Rule("block", "example.org", "/en/1", SITE_PRIORITY),
    urls.Rule("allow", "com", "/fr/", SITE_PRIORITY),
    urls.Rule("block", "com", "/de/", SITE_PRIORITY),
)


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_false_rejection: float = 0.05
) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules calibrated for its language."""
    metrics = materialize(
        quality.compute_quality_metrics(read(spark, data_dir, DOCUMENTS)).drop(
            "text", "source", "n_chars"
        )
    )
    cutoffs = quality.calibrate_cutoffs(
        metrics, read(spark, data_dir, LABELS), "lang", max_false_rejection
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality.apply_quality_rules(metrics, cutoffs).select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rule", "certified"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return bpe.round_trip(
        read(spark, data_dir, DOCUMENTS), bpe.load_encoding(rank_file)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _digest("decoded").alias("decoded_sha256"),
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_length: int = 100
) -> DataFrame:
    """Deduplicate long byte substrings, keeping the first occurrence, and return removal statistics per document."""
    deduplicated = suffix_array.remove_repeats(
        read(spark, data_dir, DOCUMENTS), min_length
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _digest("kept").alias("kept_sha256")
    )


def maximal_repeats(
    spark: SparkSession, data_dir: str, min_length: int = 100
) -> DataFrame:
    """Return every maximal repeat, keyed by first occurrence and length, with its ``starts`` in each document."""
    docs = read(spark, data_dir, DOCUMENTS)
    groups = suffix_array.find_maximal_repeats(docs, min_length, by_document=True)
    first_occurrence = (
        F.col("source")[name].alias(f"first_{name}") for name in ("doc_id", "start")
    )
    repeats = groups.select(*first_occurrence, "length", "doc_id", "starts")
    # Rows only need merging when different texts share a doc_id. Otherwise, avoid shuffling the whole result.
    if (
        docs.select("doc_id", variant_hash())
        .dropna()
        .distinct()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return repeats
    return repeats.groupBy(repeats.columns[:-1]).agg(
        F.sort_array(F.flatten(F.collect_list("starts"))).alias("starts")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 4
) -> DataFrame:
    """Return each document's log10 probability under a byte-level PPM model and a word unigram baseline.

    Both models are trained on the same 80% split.
    """
    docs = read(spark, data_dir, DOCUMENTS)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    train_docs = docs.filter(~is_held_out)
    baseline_scores = staged(
        unigram.score(docs, unigram.count_tokens(train_docs)).withColumnRenamed(
            "score", "base_score"
        )
    )
    ppm_scores = staged(ppm.score(docs, ppm.train(train_docs, order)))
    rows = docs.select(document_key(), "doc_id", is_held_out.alias("held_out"))
    return (
        rows.join(baseline_scores, "document")
        .join(ppm_scores, "document")
        .drop("document")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII in each document: counts of the four base kinds, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return pii.find_personal_data(read(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        _digest(format_spans(filter_spans(*pii.BASE_KINDS))).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None
) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to a ``blocklist_rule``.

    The blocklist is read from ``url_rules.parquet`` in ``rules_dir`` and may be of any size. Without
    ``rules_dir``, a small default blocklist is used.
    """
    rules = urls.create_rule_table(
        spark, SITE_RULES if rules_dir else SITE_RULES + urls.DEFAULT_BLOCKLIST
    )
    if rules_dir:
        rules = rules.unionByName(
            read(spark, rules_dir, URL_RULES).withColumn("priority", F.lit(0))
        )
    is_site_rule = F.col("priority") == SITE_PRIORITY
    return urls.apply_url_rules(read(spark, data_dir, PAGES), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("blocklist_rule"),
    )


def best_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_every``.

    Embeddings are quantized in steps of 1/64.
    """
    vector = inner_products.quantize(F.col("embedding"), 64).alias("vector")
    vectors = read(spark, data_dir, EMBEDDINGS).select("vec_id", vector)
    return inner_products.top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def copied_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove long passages that appear in earlier documents and return removal statistics per document."""
    deduplicated = lempel_ziv.remove_copied_passages(
        read(spark, data_dir, DOCUMENTS), min_words
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _digest("kept").alias("kept_sha256")
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: dict | None = None,
    temperature: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Sample one shuffled epoch of documents, mixing sources by ``weights`` if given, otherwise by ``temperature``."""
    docs = read(spark, data_dir, DOCUMENTS)
    return mixing.resample_documents(
        docs, mixing.compute_sampling_rates(docs, weights, temperature), seed
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read(spark, data_dir, DOCUMENTS), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the smallest id in its near-duplicate group."""
    vectors = read(spark, data_dir, LABELLED_EMBEDDINGS)
    return vector_dedup.near_duplicate_vectors(
        vectors, vector_dedup.SearchConfig(threshold)
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, k: int = 2000, min_count: int = 30
) -> DataFrame:
    """Return the top collocations of two to four words per language, with the counts used to score them."""
    return collocations.mine_collocations(
        read(spark, data_dir, DOCUMENTS), k, min_count
    )


def dataset_manifest(spark: SparkSession, data_dir: str, arity: int = 3) -> DataFrame:
    """Return each document's hash and Merkle inclusion proof, with the root hash of the corpus."""
    manifest = merkle.build_manifest(read(spark, data_dir, DOCUMENTS), arity=arity)
    return manifest.entries.withColumn("root", F.lit(manifest.root).cast("string"))


def delivery_audit(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str | None = None,
    root: str | None = None,
    arity: int = 3,
) -> DataFrame:
    """Classify documents as intact, altered, missing or surplus against a saved manifest and its published root.

    An empty dataset has no manifest or root, so omitting both marks every document as surplus. Passing only one
    of them is an error.
    """
    docs = read(spark, data_dir, DOCUMENTS)
    entries = (
        spark.read.parquet(manifest_dir)
        if manifest_dir
        else docs.limit(0).withColumn("leaf", F.lit(""))
    )
    return merkle.audit_delivery(docs, entries, root, arity=arity)


def _digest(value: Column | str) -> Column:
    return F.sha2(value, 256)
