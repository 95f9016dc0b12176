"""Tests that jobs produce complete results despite task failures and executor loss."""

from pyspark import TaskContext

from fleetpulse.jobs.ingest import backfill_lines
from fleetpulse.operators.ledger import merge_issues
from fleetpulse.plans.positions import with_row_numbers
from fleetpulse.queries.logs import LOG_STORE_SQL
from fleetpulse.sources.dataset import Dataset
from fleetpulse.tables import FINDINGS, ISSUES, LOG_ENTRIES, LOG_LINES
from tests.builders import at
from tests.comparison import assert_matches_sql, column, rows


def count_cached_blocks(spark):
    block_manager = spark._jsc.sc().env().blockManager()
    block_id = spark._jvm.org.apache.spark.storage.RDDBlockId
    return sum(
        block_manager.getStatus(block_id(rdd_id, partition)).isDefined()
        for rdd_id, rdd in spark._jsc.getPersistentRDDs().items()
        for partition in range(rdd.getNumPartitions())
    )


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_backfill_stores_lines_exactly_once_when_every_task_is_retried(
    spark, store, awkward
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    lines_df = Dataset(spark, awkward).read(LOG_LINES)
    backfill_lines(
        store, lines_df.mapInArrow(fail_first_attempt, lines_df.schema), at()
    )
    stored_df = LOG_ENTRIES.shaped(store.read(LOG_ENTRIES))
    assert_matches_sql(stored_df.drop("id", "created_at"), awkward, LOG_STORE_SQL)
    assert len(set(column(stored_df, "id"))) == stored_df.count()


def test_row_numbers_are_correct_after_executor_loss(spark):
    numbered_df = with_row_numbers(spark.range(100, 0, -1), "id")
    simulate_executor_loss(spark)
    assert rows(numbered_df) == [(i, i) for i in range(1, 101)]
