"""Size-dependent choices: spreading narrow inputs and the broadcast size check."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexispark.operators.sizing import MAX_SPLIT_CONF, MIN_PARTITIONS_CONF, fits_broadcast, small_splits, spread


def test_inputs_are_spread_only_on_request(spark):
    narrow, wide = spark.range(1000, numPartitions=1), spark.range(1000, numPartitions=9)
    assert spread(narrow).rdd.getNumPartitions() == 1
    spark.conf.set(MIN_PARTITIONS_CONF, "8")
    try:
        assert [spread(df).rdd.getNumPartitions() for df in (narrow, wide)] == [8, 9]
        assert sorted(r.id for r in spread(narrow).collect()) == list(range(1000))
    finally:
        spark.conf.unset(MIN_PARTITIONS_CONF)


def test_small_splits_hold_fewer_files_and_end(spark, tmp_path):
    spark.range(64, numPartitions=32).write.parquet(f"{tmp_path}/t")
    parts = lambda: spark.read.parquet(f"{tmp_path}/t").rdd.getNumPartitions()
    usual, setting = parts(), spark.conf.get(MAX_SPLIT_CONF)
    with small_splits(spark):
        assert parts() > usual
    assert (parts(), spark.conf.get(MAX_SPLIT_CONF)) == (usual, setting)


def test_smaller_splits_of_the_session_stay(spark):
    usual = spark.conf.get(MAX_SPLIT_CONF)
    try:
        for setting, wanted in (("1m", 1 << 20), ("512kb", 1 << 19), ("1g", 8 << 20), ("4096", 4096)):
            spark.conf.set(MAX_SPLIT_CONF, setting)
            with small_splits(spark):
                assert int(spark.conf.get(MAX_SPLIT_CONF)) == wanted
            assert spark.conf.get(MAX_SPLIT_CONF) == setting
    finally:
        spark.conf.set(MAX_SPLIT_CONF, usual)


def test_broadcast_check_uses_the_configured_limit(spark):
    rows = spark.range(100).select(F.lit("x" * 100).alias("term"))
    assert fits_broadcast(rows, F.octet_length("term"))
    spark.conf.set("lexispark.broadcast.maxBytes", "5000")
    try:
        assert not fits_broadcast(rows, F.octet_length("term"))
    finally:
        spark.conf.unset("lexispark.broadcast.maxBytes")


def test_local_paths_are_refused_on_clusters():
    from lexispark.sources.scratch import on_one_machine

    assert [on_one_machine("spark://host:7077", p) for p in ("/tmp/w", "file:/tmp/w", "hdfs://n/w", "s3a://b/w")] == [True, True, False, False]
    assert not any(on_one_machine(m, "/tmp/w") for m in ("local", "local[*]", "local[4]"))
    assert on_one_machine("local-cluster[2,1,1024]", "/tmp/w")
