"""Schema validation and general DataFrame utilities."""

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"Required columns {missing} are missing from {source}; found {df.columns}."
        )
    return df


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Add an optimizer barrier so that downstream filters reuse ``columns`` instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projected expression at every reference, which
    multiplies the scan cost for columns parsed from text. Filters on a generator's output are not pushed down.
    """
    other_cols = [f"`{name}`" for name in df.columns if name not in columns]
    barrier_df = df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(columns)})))"
    )
    return barrier_df.selectExpr(*(f"`{name}`" for name in df.columns))


def with_formulas(
    df: DataFrame, formulas: Mapping[str, str], keep: Collection[str] | None = None
) -> DataFrame:
    """Append SQL formulas as columns, replacing any of the same name. A formula may reference earlier ones.

    If ``keep`` is given, only those columns are appended, and formulas they do not depend on are omitted from the plan.
    """
    keep = formulas if keep is None else keep
    dependencies = set(keep)
    for name in reversed(list(formulas)):
        if name in dependencies:
            dependencies.update(re.findall(r"\w+", formulas[name]))
    formula_cols = [name for name in formulas if name in dependencies]
    computed = df.drop(*formula_cols).selectExpr(
        "*", *(f"{formulas[name]} AS {name}" for name in formula_cols)
    )
    return computed.drop(
        *(name for name in formula_cols if name not in keep and name not in df.columns)
    )
