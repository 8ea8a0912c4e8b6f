"""Non-destructive outputs: versions and once-per-batch writes."""

import os

from pagesift.sources import versions


def test_latest_version_and_batch_once(spark, tmp_path):
    root = str(tmp_path / "manifest")
    assert versions.latest_version(root) is None
    first = versions.new_version(root)
    spark.createDataFrame([(1,)], "x int").write.parquet(first)
    second = versions.new_version(root)
    spark.createDataFrame([(2,)], "x int").write.parquet(second)
    assert versions.latest_version(root) == second
    assert os.path.isdir(first)  # the older version is kept

    folder = str(tmp_path / "log")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    versions.write_batch_once(df, folder, 0)
    versions.write_batch_once(df, folder, 0)  # a replay of batch 0 adds nothing
    versions.write_batch_once(df.limit(1), folder, 1)
    assert len(os.listdir(os.path.join(folder, "batch_id=0"))) == 1
    assert spark.read.parquet(folder).count() == 3
    assert versions.latest_batch(folder).startswith(os.path.join(folder, "batch_id=1"))


def test_manifest_reader_takes_newest_and_models_refuse_overwrite(spark, tmp_path):
    import pytest
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import SQLTransformer

    from pagesift.operators import catalogue
    from pagesift.operators import model as clf

    root = str(tmp_path / "manifest")
    old = spark.createDataFrame([("/r/train/a_class_1/x.jpg",)], "path string")
    new = spark.createDataFrame([("/r/test/b_class_2/y.jpg",)], "path string")
    catalogue.write_manifest(catalogue.build_manifest(old, "/r"), root)
    catalogue.write_manifest(catalogue.build_manifest(new, "/r"), root)
    assert [r.image_path for r in catalogue.read_manifest(spark, root).collect()] == ["/r/test/b_class_2/y.jpg"]

    model = PipelineModel([SQLTransformer(statement="SELECT * FROM __THIS__")])
    names = spark.createDataFrame([(0, "letter")], "label int, category string")
    path = str(tmp_path / "model")
    clf.save_model(model, names, path)
    with pytest.raises(Exception):
        clf.save_model(model, names, path)
    clf.save_model(model, names, path, overwrite=True)
    assert clf.load_model(spark, path)[1].count() == 1
