"""Tables that streams write, after failures in the middle of a batch. All rows are made up."""

from wardflow.streaming.epochs import EpochLog


def test_only_one_committed_attempt_of_each_epoch_is_read(spark, tmp_path):
    table = EpochLog(spark, str(tmp_path / "table"), "key long, value long")
    assert table.read().count() == 0

    def batch(*rows):
        return spark.createDataFrame(rows, "key long, value long")

    # A first attempt that stopped before its commit: only some of its rows were written.
    batch((1, 10)).write.parquet(str(tmp_path / "table/rows/epoch=0/attempt=0"))
    assert table.read().count() == 0
    table.write(batch((1, 10), (2, 20)), 0)
    table.write(batch((1, 10), (2, 20)), 0)  # replayed after its commit
    table.write(batch((2, 21)), 1)
    assert sorted(table.read().select("epoch", "key", "value").collect()) == [(0, 1, 10), (0, 2, 20), (1, 2, 21)]
    assert sorted(table.latest(["key"]).select("key", "value").collect()) == [(1, 10), (2, 21)]
