from tablescope.session import dataset_tag, output_path, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    path = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == path.rstrip("/")
    assert output_path(spark, "/data/a", "models/x").startswith(path.rstrip("/") + "/tablescope/")


def test_dataset_tag_is_stable_and_distinct():
    assert dataset_tag("/data/a") == dataset_tag("/data/a/")
    assert dataset_tag("/data/a") != dataset_tag("/data/b")
