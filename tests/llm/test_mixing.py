import math
from collections import Counter
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, queries
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpus import TEXTS_DDL, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    make_dataframe,
    settings,
    write_tables,
)

DOCS_DDL = f"{TEXTS_DDL}, source string"
RATES_DDL = "source string, rate double"


def poisson_quantile(probability, rate):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_are_poisson_quantiles_of_document_hashes(spark):
    rates = {"thin": 0.3, None: 2.5, "tiny": 900.0, "off": 0.0}
    rows = [
        (doc_id, "text", source)
        for source in ("thin", None, "off", "unnamed")
        for doc_id in range(2000)
    ]
    rows += [
        (None, None, "tiny"),
        (1, "", "tiny"),
        (1, "", "tiny"),
        (-1, "long " * 100_000, None),
    ]
    docs = make_dataframe(spark, DOCS_DDL, rows)
    hashes = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(7), "doc_id", F.ifnull("text", F.lit("")))
    ).collect()
    counts = [
        (
            doc_id,
            source,
            poisson_quantile((doc_hash % 2**64 >> 11) / 2**53, rates.get(source, 0)),
        )
        for doc_id, source, doc_hash in hashes
    ]

    resampled_df = mixing.resample_documents(
        docs, make_dataframe(spark, RATES_DDL, rates.items()), seed=7
    )
    assert to_multiset(resampled_df, "doc_id", "source", "copy") == to_multiset(
        [(*row, copy) for *row, n in counts for copy in range(n)]
    )
    null_source_counts = [n for _, source, n in counts if source is None]
    assert (mean(null_source_counts), variance(null_source_counts)) == pytest.approx(
        (2.5, 2.5), rel=0.1
    )


@pytest.mark.parametrize("weights", [None, {"web": 1, None: 2}])
def test_source_mix_matches_brute_force(spark, tmp_path, weights):
    rows = [
        (
            doc_id,
            "é" * (doc_id % 7),
            "en",
            ["web", "web", "web", "books", None][doc_id % 5],
            0,
        )
        for doc_id in range(500)
    ]
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(text.encode()) + 1
    targets = weights or {source: math.sqrt(size) for source, size in sizes.items()}
    rates = {
        source: targets.get(source, 0) / sum(targets.values()) * sizes.total() / size
        for source, size in sizes.items()
    }
    hashes = (
        make_dataframe(spark, DOCUMENTS, rows)
        .select("doc_id", "source", F.xxhash64(F.lit(0), "doc_id", "text"))
        .collect()
    )
    counts = [
        (doc_id, poisson_quantile((doc_hash % 2**64 >> 11) / 2**53, rates[source]))
        for doc_id, source, doc_hash in hashes
    ]
    resampled_df = queries.source_mix(
        spark, write_tables(tmp_path, {DOCUMENTS: rows}), weights
    )
    assert to_multiset(resampled_df, "doc_id", "copy") == to_multiset(
        (doc_id, copy) for doc_id, n in counts for copy in range(n)
    )


def test_resampling_matches_target_weights(spark):
    rows = [(doc_id, "x" * 9, "web") for doc_id in range(9000)] + [
        (doc_id, "y" * 99, "books") for doc_id in range(300)
    ]
    docs = make_dataframe(spark, DOCS_DDL, rows + [(0, "z", "unnamed")])
    rates = mixing.compute_sampling_rates(
        docs, {"web": 1, "books": 3, "absent": 5}, epochs=2
    )
    sizes = Counter()
    for (source, text), n in to_multiset(
        mixing.resample_documents(docs, rates), "source", "text"
    ).items():
        sizes[source] += n * (len(text) + 1)
    assert sizes == pytest.approx({"web": 60_000, "books": 180_000}, rel=0.07)


def test_temperature_flattens_weights(spark):
    docs = make_dataframe(
        spark, DOCS_DDL, [(1, "x" * 899, "large"), (2, "y" * 98, None), (3, None, None)]
    )
    rates = {
        row.source: (row.target_weight, row.rate)
        for row in mixing.compute_sampling_rates(docs).collect()
    }
    assert rates == {
        "large": pytest.approx((0.75, 750 / 900)),
        None: pytest.approx((0.25, 2.5)),
    }
    assert mixing.resample_documents(
        docs, mixing.compute_sampling_rates(docs, {"large": 0})
    ).isEmpty()
    with pytest.raises(ValueError):
        mixing.compute_sampling_rates(docs, {"large": -1})


def test_row_order_is_random_but_independent_of_partitioning(spark):
    docs = with_conflicting_columns(
        spark, [(doc_id, "t", "ab"[doc_id // 200]) for doc_id in range(400)], DOCS_DDL
    )
    rates = mixing.compute_sampling_rates(docs, epochs=2)
    resampled_df = mixing.resample_documents(docs, rates, annotate=False)
    assert resampled_df.columns == docs.columns
    rows = resampled_df.collect()
    with settings(spark, LARGE_DATA_CONF):
        assert (
            mixing.resample_documents(
                docs.repartition(3), rates, annotate=False
            ).collect()
            == rows
        )
    assert mean(
        row.source != next_row.source for row, next_row in zip(rows, rows[1:])
    ) == pytest.approx(0.5, abs=0.07)
