"""Mix data sources according to target weights, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.randomness import random_fraction
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordering import with_running_totals
from wardlight.session import checkpoint


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, its ``source_size`` and ``target``.

    Documents need a ``doc_id``, ``source``, ``size`` in any unit and a ``quality`` weight. A total
    of ``budget`` times the corpus size is allocated to the sources by their ``weight`` in
    ``weights``, with each source capped at ``max_epochs`` times its own size. A source first
    contributes as many full epochs as fit in its target. The remainder is filled by
    quality-weighted sampling without replacement (Efraimidis and Spirakis, 2006), stopping when the
    next document would move the total further from the target. Documents are never split.

    A null source is treated as a regular source. A null size counts as 0, an unlisted source has
    weight 0, and documents without a positive quality are sampled last. The random value depends
    only on the seed, id and size, so reruns are deterministic and duplicate rows are selected or
    skipped together. Existing columns with the three output names are overwritten, and empty input
    gives empty output. ``documents`` is read twice.
    """
    uniform = random_fraction("mixing", seed, "doc_id", "size")
    quality = F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(1e-100)
    )
    keyed_docs = documents.select(
        F.struct("*").alias("row"),
        _null_safe_source_key(),
        F.zeroifnull(F.col("size").cast("long")).alias("size"),
        (-F.log1p(-uniform) / quality).alias("key"),
    )
    key_sizes = checkpoint(
        keyed_docs.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    source_sizes = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint(
        _with_targets(
            source_sizes.join(source_weights, "source", "left"), budget, max_epochs
        )
    )

    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    running_totals = with_running_totals(
        key_sizes, ["source"], ["key"], {"end": F.col("size")}
    )
    cutoff_keys = (
        lookup_join(running_totals, sources, ["source"], "key")
        .filter(F.col("end") - F.col("size") / 2 < remainder)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    plan = checkpoint(sources.join(cutoff_keys, "source", "left"))
    copies = full_epochs + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    row = F.col("row").withField("copies", copies)
    for name in ("source_size", "target"):
        row = row.withField(name, F.col(name))
    return (
        lookup_join(keyed_docs, plan, ["source"], "key")
        .select(row.alias("row"))
        .select("row.*")
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in an array so that null sources match when used as a join key."""
    return F.array(F.col("source").cast("string")).alias("source")


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target``: its weight times a shared scale factor, up to its cap.

    This is a water-filling allocation. Sources reach their caps in ascending order of cap / weight.
    Assuming that only a prefix of that order is capped gives a candidate scale factor for the other
    sources, and the true factor is the largest candidate. The excess is therefore redistributed in
    a single pass for any number of sources.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.greatest("weight", F.lit(0.0))
    sources = checkpoint(sources.withColumns({"cap": cap, "weight": weight}))
    sum_columns = {
        "caps": F.col("cap"),
        "weights": F.col("weight"),
        "sizes": F.col("source_size"),
    }
    order_by = [F.try_divide("cap", "weight").asc_nulls_last(), "source"]
    remaining_budget = budget * F.col("sizes_total") - (F.col("caps") - F.col("cap"))
    uncapped_weight = F.col("weights_total") - F.col("weights") + F.col("weight")
    running_totals = with_running_totals(sources, [], order_by, sum_columns).filter(
        F.col("weight") > 0
    )
    scale_factor = (
        running_totals.agg(F.max(remaining_budget / uncapped_weight)).first()[0] or 0.0
    )
    target = F.least("cap", F.col("weight") * scale_factor)
    return sources.select("source", "source_size", target.alias("target"))
