from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strikeline.catalog import get_all_queries
from strikeline.operators.market_data import TENOR_DAYS
from tests.made_up import CORRECTION_ARROW_SCHEMA, QUOTE_ARROW_SCHEMA
from tests.worked.market import POSITION_ARROW_SCHEMA, curve, day, dividend

SCHEMAS = {
    "option_quotes": QUOTE_ARROW_SCHEMA,
    "quote_corrections": CORRECTION_ARROW_SCHEMA,
    "option_positions": POSITION_ARROW_SCHEMA,
    "rate_curve": pa.schema(dict.fromkeys(("rate_date", *TENOR_DAYS), pa.string())),
    "dividend_yields": pa.schema(
        dict.fromkeys(("symbol", "div_date", "div_value"), pa.string())
    ),
    "quote_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("file_name", pa.string()),
            QUOTE_ARROW_SCHEMA.field("sent_at"),
            ("csv_text", pa.string()),
        ]
    ),
}
FLAT_MARKET = {
    "rate_curve": [curve(day(offset), r_1m=2, r_12m=2) for offset in range(400)],
    "dividend_yields": [
        dividend(symbol, f"Dec 31, {year}", 0.01)
        for symbol in ("AAA", "BBB")
        for year in (2020, 2021)
    ],
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares selected columns with the expected rows.

    Row order is ignored. By default, the rate is 2% on every date and the dividend yield of AAA and BBB is 1%.
    """
    run_ids = count()

    def assert_query_result(query, columns, expected, quotes=(), **tables):
        data_dir = tmp_path / str(next(run_ids))
        tables = FLAT_MARKET | tables | {"option_quotes": quotes}
        data_dir.mkdir()
        for name, schema in SCHEMAS.items():
            pq.write_table(
                pa.Table.from_pylist(list(tables.get(name, ())), schema),
                data_dir / f"{name}.parquet",
            )
        actual = (
            get_all_queries()[query](spark, str(data_dir))
            .selectExpr(*columns.split())
            .collect()
        )
        assert _sort_rows(actual) == [
            tuple(map(_approx, row)) for row in _sort_rows(expected)
        ]

    return assert_query_result


def _sort_rows(rows):
    def to_sort_key(value):
        return str(round(value, 3) + 0.0 if isinstance(value, int | float) else value)

    return sorted(map(tuple, rows), key=lambda row: list(map(to_sort_key, row)))


def _approx(value):
    """Wrap numbers in ``pytest.approx``, since the finite-difference Greeks are only accurate to about five digits."""
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    return pytest.approx(value, rel=1e-4, abs=1e-8) if is_number else value
