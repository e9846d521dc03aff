from contrail.session import scale_conf


def test_partitions_follow_input_size():
    assert scale_conf(10 * 1024**2)["spark.sql.shuffle.partitions"] == "8"
    # 1 TB shuffles as about 2 TB: 8,192 partitions of 256 MB.
    assert scale_conf(1024**4)["spark.sql.shuffle.partitions"] == "8192"
    big = scale_conf(100 * 1024**4)
    assert big["spark.sql.shuffle.partitions"] == "819200"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
