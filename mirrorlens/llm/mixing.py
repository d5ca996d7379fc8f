"""Mix documents to target shares of several attributes at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mirrorlens.functions.joins import broadcast_if_small
from mirrorlens.llm.tables import staged


def token_count(text: Column) -> Column:
    """Number of runs without white space; 0 for null and empty texts."""
    text = F.trim(F.coalesce(text, F.lit("")))
    return F.when(text == "", 0).otherwise(F.size(F.split(text, r"\s+"))).cast("long")


def topic(text: Column) -> Column:
    """What a text mostly is, from its marks: table, noise, licensed, capitals or prose."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike(r"[#$%&*]{3}\s"), "noise")
        .when(text.contains("icense"), "licensed")
        .when(F.upper(text) == text, "capitals")
        .otherwise("prose")
    )


def tempered_shares(cells: DataFrame, attribute: str, exponent: float) -> DataFrame:
    """(attribute, share): token shares raised to ``exponent``; below 1 lifts rare values."""
    sums = cells.groupBy(attribute).agg(F.pow(F.sum("tokens").cast("double"), F.lit(exponent)).alias("share"))
    return sums.join(F.broadcast(sums.agg(F.sum("share").alias("whole")))).select(attribute, (F.col("share") / F.col("whole")).alias("share"))


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], part: float, tolerance: float = 0.005, max_sweeps: int = 25
) -> DataFrame:
    """``cells`` (attributes, tokens) with the tokens to take from each in ``taken``.

    Iterative proportional fitting: in turn for each attribute, the tokens to
    take are scaled so that its values get their target shares (attribute,
    share) of ``part`` of all tokens, until a sweep over all attributes changes
    no cell by more than ``tolerance``. No cell gives more than it has, so a
    target beyond the supply is met as far as it goes. Values without a target
    get nothing.
    """
    whole = cells.agg(F.sum("tokens").alias("whole"))
    state = cells.withColumn("taken", F.col("tokens") * F.lit(float(part)))
    for name, shares in targets.items():
        state = state.join(shares.withColumnRenamed("share", f"share_{name}"), name, "left")
    state = staged(state.join(F.broadcast(whole)).fillna(0.0, [f"share_{name}" for name in targets]), "cells")
    for _ in range(max_sweeps):
        moved = state.withColumn("before", F.col("taken"))
        for name in targets:
            now = F.sum("taken").over(Window.partitionBy(name))
            factor = F.when(now > 0, F.col(f"share_{name}") * F.col("whole") * part / now).otherwise(0.0)
            moved = moved.withColumn("taken", F.least(F.col("tokens").cast("double"), F.col("taken") * factor))
        moved = staged(moved, "cells")
        change = moved.agg(F.max(F.abs(F.col("taken") - F.col("before")) / F.greatest("tokens", F.lit(1)))).first()[0]
        state = moved.drop("before")
        if change is None or change <= tolerance:
            break
    return state.select(*targets, "tokens", "taken")


def mix_documents(
    documents: DataFrame,
    attributes: dict[str, Column],
    part: float = 0.5,
    exponent: float = 0.8,
    targets: dict[str, DataFrame] | None = None,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with ``mix_tokens``, ``mix_probability`` and ``mix_kept``.

    A sample of the documents where ``mix_kept`` holds has about ``part`` of
    all tokens, and each attribute's values have their target shares of them.
    Attributes are named column expressions; without ``targets`` their values'
    own shares are tempered by ``exponent``. Each document is kept with the
    probability of its cell (its values of all attributes) by a hash of its id
    and ``seed``, so reruns keep the same ones and copies of a row stay together.

    Null values of an attribute form a value of their own, named ''. Null and
    empty texts have no tokens and are never kept. Existing columns of the
    three names are replaced; all others are kept.
    """
    documents = documents.drop("mix_tokens", "mix_probability", "mix_kept")
    keys = {f"mix_{name}": F.coalesce(c.cast("string"), F.lit("")) for name, c in attributes.items()}
    marked = documents.withColumns(keys | {"mix_tokens": token_count(F.col("text"))})
    cells = staged(marked.groupBy(*keys).agg(F.sum("mix_tokens").alias("tokens")), "cells")
    if targets is None:
        shares = {key: tempered_shares(cells, key, exponent) for key in keys}
    else:
        shares = {f"mix_{name}": shares.withColumnRenamed(name, f"mix_{name}") for name, shares in targets.items()}
    taken = rake(cells, shares, part)
    rates = taken.select(*keys, F.when(F.col("tokens") > 0, F.col("taken") / F.col("tokens")).otherwise(0.0).alias("mix_probability"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) * F.lit(2.0**-53)
    return (
        marked.join(broadcast_if_small(rates), list(keys), "left")
        .withColumn("mix_kept", (F.col("mix_tokens") > 0) & (chance < F.col("mix_probability")))
        .drop(*keys)
    )
