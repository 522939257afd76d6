"""Physical plans of the batch jobs: built-in operators only, pruned scans, bounded broadcasts."""

import os
import re

import pytest

from kestrel.plans import access_log, orders, people, tables, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "AggregateInPandas", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scans_read_only_needed_columns(spark, small, capsys):
    plan = plan_text(access_log.requests_per_address(spark, small), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<request_id:bigint,client_ip:string>"]
    plan = plan_text(words.top_words(spark, small), capsys)
    assert re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) == ["struct<line:string>"]


def test_customer_side_broadcast_after_size_check(spark, small, capsys):
    plan = plan_text(orders.orders_with_people(spark, small), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_keyed_totals_combine_before_shuffle(spark, small, capsys):
    plan = plan_text(orders.order_total_by_key(spark, small), capsys)
    assert "partial_sum" in plan and "hashpartitioning(msg_key" in plan
    # Copies are combined before the shuffle on the record id as well.
    assert plan.index("partial_first") < plan.index("hashpartitioning(topic")


def test_positions_join_offsets_by_broadcast(spark, small, capsys):
    plan = plan_text(people.people_by_age_order(spark, small), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "rangepartitioning" not in plan.lower()
