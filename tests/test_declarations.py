"""Tests for sources, replicas and extracts declared in JSON."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakemill.plans.declarations import example_declaration, parse_declaration
from lakemill.plans.definitions import DefinitionError
from lakemill.sources.lake import Lake
from lakemill.sync import declared, sql
from lakemill.sync.log import SyncLog
from lakemill.sync.runner import Synchronizer
from tests.support.compare import assert_matches_sql, assert_rows, by_name
from tests.support.lakes import drop_column, make_records


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (declared.sync_declared_definition, sql.DECLARED_STOCK_JOBS_SQL),
        (declared.backfill_added_columns, sql.WIDENED_REPLICA_SQL),
    ],
    ids=by_name,
)
def test_entry_point_matches_reference_sql(check_against_sql, query, expected):
    check_against_sql(query, expected)


def test_declared_join_syncs_to_target_table(spark, sample_lake_dir, warehouse):
    declared.sync_declared_join(spark, sample_lake_dir, warehouse.path)
    target_df = warehouse.table("crm_order_book").read()

    assert assert_matches_sql(target_df, sample_lake_dir, sql.ORDER_BOOK_SQL)
    second_run_count = target_df.where(
        "o_orderdate >= TIMESTAMP_NTZ '2000-01-01'"
    ).count()
    assert_rows(
        SyncLog(warehouse).read().select("TableName", "RowsAffected"),
        ("order_book", second_run_count),
    )


def test_empty_refresh_preserves_extract_and_logs_to_custom_table(
    spark, sample_lake_dir, warehouse
):
    declared.refresh_declared_extract(
        spark, sample_lake_dir, warehouse.path, log_table="history"
    )

    assert assert_matches_sql(
        warehouse.table("PlanOpenParts").read(),
        sample_lake_dir,
        sql.OPEN_PART_DEMAND_SQL,
    )
    assert_rows(
        SyncLog(warehouse, "history").read().select("TableName", "RowsAffected"),
        ("open_part_demand", 0),
    )
    assert SyncLog(warehouse).read().isEmpty()


def test_joined_sources_can_share_column_names(frame, warehouse):
    job = {
        "key": "towns",
        "source": "town",
        "joins": [{"source": "land", "on": "town.land_id = land.id", "how": "left"}],
        "computed": {"town_name": "town.name", "land_name": "land.name"},
        "columns": ["town_name", "land_name"],
    }
    sources = {
        "town": frame("name string, land_id int", ("Aby", 1), ("Bury", None)),
        "land": frame("name string, id int", ("North", 1), ("Nowhere", None)),
    }
    Synchronizer(sources, warehouse, parse_declaration(json.dumps([job])).jobs).sync(
        "towns"
    )
    assert_rows(
        warehouse.table("original_towns").read(), ("Aby", "North"), ("Bury", None)
    )


def test_rejects_declared_column_missing_from_source_files(
    spark, sample_lake_dir, warehouse, tmp_path
):
    sources = {"lands": {"table": "nation", "columns": "n_name string, n_motto string"}}
    jobs = [
        {"key": "mottos", "target": "mottos", "query": "SELECT n_motto FROM {lands}"}
    ]
    declaration = parse_declaration(json.dumps({"sources": sources, "jobs": jobs}))
    lake = Lake(spark, sample_lake_dir, declared=declaration.sources)

    with pytest.raises(DefinitionError, match="n_motto"):
        Synchronizer(lake, warehouse, declaration.jobs).sync("mottos")
    assert not list(tmp_path.iterdir())


def test_declared_job_supports_computed_columns_and_lookback(make_lake, warehouse):
    declaration = {
        "key": "prices",
        "source": "tdisa001",
        "columns": ["part", "pris", "timestamp"],
        "computed": {"part": "trim(item)"},
        "row_key": ["part"],
        "version": "timestamp",
        "lookback_days": 7,
    }
    jobs = parse_declaration(json.dumps([declaration])).jobs
    prices = make_records(
        "item pris timestamp",
        (" A", 2, "2024-01-09"),
        ("A", 1, "2024-01-08"),
        ("B", 3, "2024-01-08"),
    )
    Synchronizer(make_lake(tdisa001=prices[:1]), warehouse, jobs).sync("prices")
    Synchronizer(make_lake(tdisa001=prices[1:]), warehouse, jobs).sync("prices")

    assert_rows(
        warehouse.table("original_prices").read().drop("timestamp"), ("A", 2), ("B", 3)
    )


@pytest.mark.parametrize(
    "fields",
    [
        {"row_key": ["elsewhere"]},
        {"version": "timestamp"},
        {"row_key": ["item"], "lookback_days": 1},
        {"row_key": ["item"], "version": "timestamp", "plant_times": ["timestamp"]},
        {"primary_key": ["item"]},
        {"columns": ["item", "ITEM "]},
        {"joins": [{"source": "tcibd001"}]},
        {"query": "SELECT * FROM {tdisa001}"},
    ],
)
def test_rejects_invalid_declaration(fields):
    with pytest.raises(DefinitionError):
        parse_declaration(
            json.dumps(
                [
                    {
                        "key": "a",
                        "source": "tdisa001",
                        "columns": ["item", "timestamp"],
                        **fields,
                    }
                ]
            )
        )


class TestBackfill:
    @pytest.fixture
    def lake(self, make_lake, warehouse):
        """Sync two rows using the original schema, then return a lake from which the second has been deleted."""
        versions = make_records(
            "pdno osta timestamp qdlv",
            *(
                ("A", None, "2024-01-01", 1),
                ("B", 10, "2024-03-01", 2),
                ("A", 20, "2024-02-01", 3),
            ),
        )
        original_jobs = example_declaration("order_status").jobs
        Synchronizer(make_lake(tisfc001=versions[:2]), warehouse, original_jobs).sync(
            "order_status"
        )
        return make_lake(tisfc001=versions[::2])

    def widened(self, sources, warehouse):
        return Synchronizer(
            sources, warehouse, example_declaration("order_status_widened").jobs
        )

    def test_backfills_rows_from_matching_source_version(self, lake, warehouse):
        synchronizer = self.widened(lake, warehouse)
        assert [synchronizer.backfill("order_status") for _ in range(2)] == [
            ["qdlv", "cdld"],
            [],
        ]
        assert_rows(
            synchronizer.read("order_status").select("pdno", "osta", "qdlv"),
            ("A", None, 1),
            ("B", 10, None),
        )

    def test_failure_leaves_replica_unchanged(self, lake, warehouse):
        failing_df = lake["tisfc001"].withColumn(
            "qdlv", F.raise_error("disk full").cast("int")
        )
        with pytest.raises(PySparkException, match="disk full"):
            self.widened({"tisfc001": failing_df}, warehouse).sync("order_status")
        drop_column(lake.path, "production_orders", "cdld")
        with pytest.raises(DefinitionError, match="cdld"):
            self.widened(lake, warehouse).sync("order_status")
        assert_rows(
            warehouse.table("original_order_status").read().drop("timestamp"),
            ("A", None),
            ("B", 10),
        )
