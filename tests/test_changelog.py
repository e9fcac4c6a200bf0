"""The streaming changelog: idempotent per micro-batch, and compaction keeps the answer."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ovenbird.streaming.io import Changelog, RunningSums

SCHEMA = StructType([StructField("k", LongType()), StructField("v", LongType())])


def test_latest_value_per_key_survives_compaction_and_replays(spark, tmp_path):
    log = Changelog(spark, str(tmp_path / "log"), ["k"], SCHEMA, compact_every=3)
    for epoch in range(8):
        rows = [(k, epoch * 10 + k) for k in range(epoch % 4 + 1)] + ([(None, epoch)] if epoch % 2 else [])
        if epoch == 7:
            rows = [(0, 70)]
        batch = spark.createDataFrame(rows, SCHEMA)
        log.write_batch(batch, epoch)
        if epoch == 5:
            log.write_batch(batch, epoch)  # a replayed micro-batch is skipped
    got = sorted((r.k if r.k is not None else -1, r.v) for r in log.latest().collect())
    # Key 0 comes from the change after the epoch-6 snapshot, the others from the snapshot.
    assert got == [(-1, 5), (0, 70), (1, 61), (2, 62), (3, 33)]
    assert log.history().where("epoch = 5").count() == 2 + 1


def test_a_stopped_write_is_repeated_in_full(spark, tmp_path):
    log = Changelog(spark, str(tmp_path / "log"), ["k"], SCHEMA, compact_every=2)
    rows = spark.createDataFrame([(1, 1), (2, 2)], SCHEMA)
    for kind in ("changes", "snapshots"):
        # What a hard stop leaves: an attempt that was never committed, with some of its files.
        left = tmp_path / "log" / kind / "epoch=2" / "attempt=try-stopped"
        rows.limit(1).write.parquet(str(left))
        (left / "_temporary" / "0").mkdir(parents=True)
    log.write_batch(rows, 2)
    log.write_batch(rows, 2)
    assert sorted(map(tuple, log.latest().collect())) == [(1, 1), (2, 2)]
    assert log.history().count() == 2


def test_sums_count_each_micro_batch_once(spark, tmp_path):
    """Keys that come back in a batch or a later one, replays and snapshots all add up, also for a NULL key."""
    log = RunningSums(spark, str(tmp_path / "log"), ["k"], SCHEMA, compact_every=2)
    assert log.latest().isEmpty()
    for epoch in range(4):
        batch = spark.createDataFrame([(1, 1), (1, 10), (None, epoch), (epoch + 2, 5)], SCHEMA)
        for _ in range(2):  # the second time is a replay
            log.write_batch(batch, epoch)
    sums = log.latest().groupBy("k").agg(F.sum("v").alias("v"), F.count("*").alias("rows"))
    found = {r.k: (r.v, r.rows) for r in sums.collect()}
    # The snapshot of epoch 2 has a row per key, and epoch 3 adds one.
    assert found == {None: (6, 2), 1: (44, 2), 2: (5, 1), 3: (5, 1), 4: (5, 1), 5: (5, 1)}
