"""Row validation against the constraints declared on a ``Table``.

Every check keeps all rows and sets ``violation`` to the name of the first constraint that a row violates.
Violations from earlier checks are preserved, so checks can be chained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table, Tables


def check_columns(df: DataFrame, table: Table) -> DataFrame:
    """Flag ``null_key``, ``null_<column>`` for a null required column, and ``long_<column>`` for an overlong string."""
    checks = [
        F.when(F.col(name).isNull(), "null_key")
        for name in table.key
        if name in df.columns
    ]
    checks += [F.when(F.col(name).isNull(), f"null_{name}") for name in table.required]
    checks += [
        F.when(F.length(name) > max_length, f"long_{name}")
        for name, max_length in table.max_lengths.items()
    ]
    return _flag_violations(df, *checks)


def check_foreign_keys(df: DataFrame, table: Table, db: Tables) -> DataFrame:
    """Flag foreign keys with no parent row in ``db``, e.g. ``unknown_film`` for ``film_id``. Nulls are allowed."""
    checked = _flag_violations(df)
    for name, parent in table.parents.items():
        parent_keys = db.read(parent).select(
            F.col(parent.key[0]).alias(name), F.lit(True).alias("_known")
        )
        violation = F.when(
            F.col(name).isNotNull() & F.col("_known").isNull(),
            f"unknown_{name.removesuffix('_id')}",
        )
        checked = _flag_violations(
            skew_aware_join(checked, parent_keys, name, "left", like=df), violation
        ).select(checked.columns)
    return checked


def check_unique_key(df: DataFrame, table: Table, existing: DataFrame) -> DataFrame:
    """Flag all but one valid row per key as ``repeated``, or all of them if the key is already in ``existing``."""
    key_cols = list(table.key)
    # Materialize so the ids that distinguish identical rows stay stable. Existing rows get -1 and take precedence.
    numbered = materialize(
        _flag_violations(df).withColumn("_row", F.monotonically_increasing_id())
    )
    valid_keys = numbered.filter(F.col("violation").isNull()).select(*key_cols, "_row")
    all_keys = valid_keys.union(existing.select(*key_cols, F.lit(-1)))
    duplicate_keys = all_keys.groupBy(key_cols).agg(
        F.min("_row").alias("_winner"), F.count("*").alias("_claims")
    )
    duplicate_keys = duplicate_keys.filter(F.col("_claims") > 1).drop("_claims")
    violation = F.when(F.col("_row") != F.col("_winner"), "repeated")
    joined = skew_aware_join(numbered, duplicate_keys, key_cols, "left", selective=True)
    return _flag_violations(joined, violation).select(numbered.columns).drop("_row")


def _flag_violations(df: DataFrame, *checks: Column) -> DataFrame:
    prior_violation = (
        F.col("violation") if "violation" in df.columns else F.lit(None).cast("string")
    )
    return df.withColumn("violation", F.coalesce(prior_violation, *checks))
