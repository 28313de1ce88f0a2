"""Rollup aggregation over a hierarchy of grains."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, grouping_id, lit

from strikeline.functions.numeric import total


def roll_up(
    df: DataFrame, grains: Mapping[str, str], amounts: Mapping[str, str]
) -> DataFrame:
    """Sum the SQL expressions in ``amounts`` at every grain, returning 0 where all values are null.

    ``grains`` maps each grain's name, coarsest first, to the grouping key it adds. The ``grain`` column
    distinguishes null keys in the data from the nulls in subtotal rows. The input is pre-aggregated at the
    finest grain, so the grouping sets expand only those sums rather than every input row.
    """
    keys = list(grains.values())
    preaggregated_df = df.groupBy(*keys).agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in amounts.items())
    )
    grouping_sets = [keys[: level + 1] for level in range(len(keys))]
    grain = lit(list(reversed(grains)))[bit_count(grouping_id())]
    totals_df = preaggregated_df.groupingSets(grouping_sets, *keys).agg(
        grain.alias("grain"), *(total(name).alias(name) for name in amounts)
    )
    return totals_df.select("grain", *keys, *amounts)
