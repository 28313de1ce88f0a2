"""Tests that incremental jobs are resumable, idempotent and leave unaffected data unchanged."""

from collections import Counter
from datetime import timedelta

import pytest

from strikeline.jobs import contracts, corrections, refresh, versions
from strikeline.operators.chains import prepare_quotes
from strikeline.operators.closing import closing_quotes
from strikeline.operators.quotes import parse_quotes
from strikeline.sources.parquet import read_table
from tests.comparison import assert_same_rows
from tests.made_up import (
    CORRECTION_ARROW_SCHEMA,
    TRADE_DATE,
    QUOTE_ARROW_SCHEMA,
    make_chain,
    make_correction,
    make_evening_timestamp,
    make_flat_market,
    make_df,
    quote,
)

DAYS = [TRADE_DATE + timedelta(offset) for offset in range(4)]


def files(directory):
    return sorted(directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    "broadcast_bytes", [refresh.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_late_arriving_quotes_add_and_extend_chains(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(refresh, "BROADCAST_BYTES", broadcast_bytes)
    on_time_rows = (
        make_chain(39, opt_type=None)
        + make_chain(40)
        + make_chain(40, opt_type="P")
        + make_chain(40, day=DAYS[1])
    )
    late_rows = [quote(opt_type=None), quote(), quote(DAYS[1], opt_type="P")]
    quotes_df = make_df(spark, on_time_rows + late_rows, QUOTE_ARROW_SCHEMA)
    market = make_flat_market(spark, DAYS)
    path = str(tmp_path / "table")
    refresh.store_prepared_quotes(
        make_df(spark, on_time_rows, QUOTE_ARROW_SCHEMA), *market, path
    )
    unaffected_files = files(tmp_path / "table" / f"trade_dt={DAYS[1]}")

    changes_df = refresh.refresh_late_chains(
        quotes_df, make_df(spark, late_rows, QUOTE_ARROW_SCHEMA), *market, path
    )
    assert {row[3:] for row in changes_df.collect()} == {
        (None, "admitted", 0, 40),
        ("C", "grown", 40, 41),
    }
    expected_df = prepare_quotes(parse_quotes(quotes_df), *market)
    assert_same_rows(read_table(spark, path, expected_df.schema), expected_df)

    refreshed_files = files(tmp_path)
    assert refresh.refresh_late_chains(
        quotes_df, make_df(spark, late_rows, QUOTE_ARROW_SCHEMA), *market, path
    ).isEmpty()
    assert files(tmp_path) == refreshed_files and set(unaffected_files) < set(
        refreshed_files
    )


def test_merge_corrections_is_order_independent_and_idempotent(spark, tmp_path):
    unchanged, restored, deleted, inserted = make_chain(4)
    older_batch = [
        make_correction(restored, "D"),
        make_correction(deleted, mid="1"),
        make_correction(unchanged, "HOLD"),
    ]
    newer_batch = [
        make_correction(restored, hours=2, mid="2"),
        make_correction(deleted, "D", hours=2),
        make_correction(inserted, mid="3"),
    ]
    for order, batches in {
        "forward": (older_batch, newer_batch),
        "backward": (newer_batch, older_batch, older_batch + newer_batch),
    }.items():
        path, quarantine_path = str(tmp_path / order), str(
            tmp_path / f"{order}_set_aside"
        )
        corrections.store_quotes(
            make_df(
                spark, [unchanged, unchanged, restored, deleted], QUOTE_ARROW_SCHEMA
            ),
            path,
        )
        for batch in batches:
            merged_df = corrections.merge_corrections(
                make_df(spark, batch, CORRECTION_ARROW_SCHEMA), path, quarantine_path
            )
        assert sorted(
            merged_df.select("quote_id", "mid", "dealer", "origin").collect()
        ) == [
            (unchanged["quote_id"], unchanged["mid"], "D1", "original"),
            (restored["quote_id"], "2", "D1", "replaced"),
            (inserted["quote_id"], "3", None, "inserted"),
        ]
        assert [
            row.change_kind for row in spark.read.parquet(quarantine_path).collect()
        ] == ["HOLD"]


def test_trade_date_correction_removes_one_chain_and_adds_another(spark, tmp_path):
    source_chain = make_chain(40)
    target_chain = make_chain(39, day=DAYS[1])
    unchanged_chain = make_chain(40, day=DAYS[2])
    quotes_df = make_df(
        spark, source_chain + target_chain + unchanged_chain, QUOTE_ARROW_SCHEMA
    )
    market = make_flat_market(spark, DAYS)
    path = str(tmp_path / "table")
    refresh.store_implied_vols(quotes_df, *market, path)
    unaffected_files = files(tmp_path / "table" / f"trade_dt={DAYS[2]}")

    def restate(feed):
        changes_df = refresh.restate_corrected_chains(
            quotes_df, make_df(spark, feed, CORRECTION_ARROW_SCHEMA), *market, path
        )
        current_counts_df = (
            spark.read.parquet(path).filter("is_current").groupBy("trade_dt").count()
        )
        return Counter(
            (row.change, row.trade_dt) for row in changes_df.collect()
        ), dict(current_counts_df.collect())

    feed = [
        make_correction(source_chain[0], trade_dt=target_chain[0]["trade_dt"]),
        make_correction(unchanged_chain[0], strike="80.00"),
    ]
    assert restate(feed) == (
        {("removed", DAYS[0]): 40, ("added", DAYS[1]): 40},
        {DAYS[1]: 40, DAYS[2]: 40},
    )
    restated_files = files(tmp_path)
    original_solver = refresh._implied_vols
    solver_row_counts = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            refresh,
            "_implied_vols",
            lambda df, *args: solver_row_counts.append(df.count())
            or original_solver(df, *args),
        )
        assert restate(feed) == ({}, {DAYS[1]: 40, DAYS[2]: 40})
    assert solver_row_counts == [0] and files(tmp_path) == restated_files
    feed.append(make_correction(source_chain[0], hours=2))
    assert restate(feed) == (
        {("added", DAYS[0]): 40, ("removed", DAYS[1]): 40},
        {DAYS[0]: 40, DAYS[2]: 40},
    )
    assert set(unaffected_files) < set(files(tmp_path))
    assert spark.read.parquet(refresh.change_log_path(path)).count() == 160


def test_merge_rewrites_only_partitions_with_new_corrections(spark, tmp_path):
    low_id_quote = quote()
    high_id_quote = quote(quote_id=5 * corrections.IDS_PER_RANGE)
    path = str(tmp_path / "table")
    feed = [make_correction(low_id_quote, mid="1")]
    corrections.store_quotes(
        make_df(spark, [low_id_quote, high_id_quote], QUOTE_ARROW_SCHEMA), path
    )

    def merge_and_get_changed_dirs():
        files_before = set(files(tmp_path))
        corrections.merge_corrections(
            make_df(spark, feed, CORRECTION_ARROW_SCHEMA),
            path,
            str(tmp_path / "set_aside"),
        )
        return {
            file.parent.name
            for file in files_before.symmetric_difference(files(tmp_path))
        }

    assert merge_and_get_changed_dirs() == {"id_range=0", "applied", "set_aside"}
    assert merge_and_get_changed_dirs() == set()
    feed.append(make_correction(high_id_quote, "D"))
    assert merge_and_get_changed_dirs() == {"id_range=5", "applied", "set_aside"}


def test_version_history_orders_late_arrivals_by_event_time(spark, tmp_path):
    original, path = quote(mid=1), str(tmp_path)
    update = make_correction(original, hours=1, mid="2")
    deletion = make_correction(original, "D", hours=2)

    def load_and_list_files(quotes, feed):
        versions.load_versions(
            make_df(spark, quotes, QUOTE_ARROW_SCHEMA),
            make_df(spark, feed, CORRECTION_ARROW_SCHEMA),
            path,
        )
        return files(tmp_path)

    load_and_list_files([], [deletion])
    assert load_and_list_files([original], [update]) == load_and_list_files(
        [original], [update, deletion]
    )
    history_df = versions.read_version_history(spark, path)
    snapshots = [
        versions.quotes_at(
            history_df, make_evening_timestamp(TRADE_DATE, hours=hours)
        ).collect()
        for hours in (-1, 0, 1, 2)
    ]
    assert [[(row.version_no, row.mid) for row in rows] for rows in snapshots] == [
        [],
        [(1, "1")],
        [(2, "2")],
        [],
    ]


def test_contract_ids_are_stable_across_loads(spark, tmp_path):
    def load_and_get_coverage(load_no, *quotes):
        contracts.load_closing_quotes(
            closing_quotes(parse_quotes(make_df(spark, quotes, QUOTE_ARROW_SCHEMA))),
            str(tmp_path),
            load_no,
        )
        return {
            row.strike: row
            for row in contracts.compute_contract_coverage(
                spark, str(tmp_path)
            ).collect()
        }

    first_coverage = load_and_get_coverage(1, quote(strike=90), quote(strike=95))
    second_batch = (
        quote(strike=80),
        quote(strike=90, mid=2),
        quote(DAYS[1], strike="95.0", mid=3),
    )
    second_coverage = load_and_get_coverage(2, *second_batch)
    stored_files = files(tmp_path)
    assert all(
        0
        < row.contract_id
        == second_coverage[strike].contract_id
        < second_coverage[80].contract_id
        for strike, row in first_coverage.items()
    )
    summary = {
        strike: (row.load_no, row.quoted_days, row.last_mid)
        for strike, row in second_coverage.items()
    }
    assert summary == {80: (2, 1, 7.64), 90: (1, 1, 2), 95: (1, 2, 3)}
    assert (
        load_and_get_coverage(3, *second_batch) == second_coverage
        and files(tmp_path) == stored_files
    )
