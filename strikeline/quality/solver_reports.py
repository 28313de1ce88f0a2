"""Reports on solver failures and on differences between pricing conventions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr

from strikeline.functions.buckets import moneyness, term
from strikeline.functions.conventions import AS_WRITTEN, MEASURES, TEXTBOOK
from strikeline.operators.frames import with_formulas
from strikeline.operators.quotes import with_contract_terms
from strikeline.operators.valuation import IV_STATUSES, with_analytics

# The model value is excluded because it equals the mid under either convention.
COMPARED_COLUMNS = (
    "rf_rate",
    "div_rate",
    "iv",
    *(name for name in MEASURES if name != "fairvalue"),
)


def solver_status_summary(iv_df: DataFrame) -> DataFrame:
    """Count quotes by ``iv_status`` for each option type, term and moneyness."""
    option_type = expr("IF(opt_type = 'C', 'call', 'put')")
    return iv_df.groupBy(
        option_type.alias("side"), term().alias("term"), moneyness().alias("moneyness")
    ).agg(
        count("*").alias("row_count"),
        *(
            count_if(col("iv_status") == status).alias(f"{status}_rows")
            for status in IV_STATUSES
        ),
        avg("iv").alias("mean_iv"),
    )


def convention_gap_report(paired_quotes: DataFrame) -> DataFrame:
    """Summarize the differences between the legacy and textbook formulas, per trade date and measure.

    ``paired_quotes`` is the output of ``pair_quotes_with_market``. Both conventions are computed on the same
    row, so the comparison needs no join and duplicate rows need no unique key.
    """
    comparison_df = with_contract_terms(paired_quotes)
    for prefix, convention in (("textbook", TEXTBOOK), ("legacy", AS_WRITTEN)):
        priced_df = with_analytics(
            with_formulas(comparison_df, convention.rates), convention
        )
        comparison_df = priced_df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in COMPARED_COLUMNS}
        )
    summary_df = comparison_df.groupBy("trade_dt").agg(
        *(_summarize_differences(name).alias(name) for name in COMPARED_COLUMNS)
    )
    return summary_df.unpivot(
        "trade_dt", list(COMPARED_COLUMNS), "measure", "gap"
    ).selectExpr(
        "trade_dt",
        "measure",
        "gap.both_rows",
        "gap.any_rows - gap.both_rows AS one_side_rows",
        "gap.total / gap.both_rows AS mean_abs_gap",
        "gap.largest AS max_abs_gap",
        "gap.textbook_total / gap.both_rows AS mean_abs_textbook",
    )


def _summarize_differences(measure: str) -> Column:
    textbook_col = f"textbook_{measure}"
    legacy_col = f"legacy_{measure}"
    abs_diff = f"abs({textbook_col} - {legacy_col})"
    return expr(
        f"""struct(count({abs_diff}) AS both_rows, count(coalesce({textbook_col}, {legacy_col})) AS any_rows,
                   sum({abs_diff}) AS total, max({abs_diff}) AS largest,
                   sum(nvl2({legacy_col}, abs({textbook_col}), NULL)) AS textbook_total)"""
    )
