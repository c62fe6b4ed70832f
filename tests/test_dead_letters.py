"""Tests for classifying a few dead letters against many valid rows. All rows are synthetic."""

from ledgerlake.jobs.dead_letters import with_status
from ledgerlake.sources.feeds import FACTS
from tests.rows import DAY_1, DAY_2, DAY_3, fact, frame
from tests.settings import simulate_large_tables
from tests.task_metrics import run_with_plan_nodes, count_shuffled_rows


def test_valid_rows_are_shuffled_once(spark):
    valid_rows = [fact(cik, start=None, day=DAY_2) for cik in range(1000)]
    rejected_rows = [
        fact(1, val=None, start=None, day=DAY_1),
        fact(1, val=None, start=None, day=DAY_1),
        fact(2, val=None, start=None, day=DAY_2),
        fact(3, val=None, start=None, day=DAY_3),
        fact(4, val=None),
        fact(5, val=None, start=None, accn=None),
    ]
    with simulate_large_tables(spark):
        input_dfs = (
            frame(spark, "fact_rows", rows) for rows in (rejected_rows, valid_rows)
        )
        result, plan_nodes = run_with_plan_nodes(with_status(*input_dfs, FACTS))
    assert sorted((row["entity"], row["status"]) for row in result.to_pylist()) == [
        ("1", "replaced"),
        ("1", "replaced"),
        ("2", "replaced"),
        ("3", "known_earlier"),
        ("4", "lost"),
        ("5", "untraceable"),
    ]
    assert count_shuffled_rows(plan_nodes) <= len(valid_rows) + 3 * len(rejected_rows)
