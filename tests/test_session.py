from spokeflow.session import checkpoint_root, new_name, new_work_dir, prepare


def test_prepare_pins_utc_and_adaptive_execution(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_work_folders_live_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "stage"), new_work_dir(spark, "stage")
    assert a.startswith(root + "/stage-") and a != b
    assert new_name("raw") != new_name("raw")
