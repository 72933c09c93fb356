import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("paylens-corpus-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.conf.set("spark.paylens.outputDir", str(folder))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.conf.unset("spark.paylens.outputDir")


@pytest.fixture(scope="session")
def save(spark, tmp_path_factory):
    """Writes rows as ``documents`` (and other tables) of a new folder; returns the folder."""

    def write(rows, **tables):
        folder = str(tmp_path_factory.mktemp("tables"))
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        full = [(i, t, "en", s, len(t or "")) for i, t, s in rows]
        spark.createDataFrame(full, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
        for name, (values, kind) in tables.items():
            spark.createDataFrame(values, kind).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write
