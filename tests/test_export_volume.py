"""Data volume tests: exports should be small on disk and shuffle each document once on load."""

from sojourn.sources import documents


def test_large_export_is_split_into_compressed_files(spark, tmp_path):
    lines_df = spark.range(150_000, numPartitions=1).selectExpr(
        "id AS seq", "repeat('x', 100) AS doc"
    )
    documents.write_numbered_lines(lines_df, str(tmp_path / "export"))
    file_sizes = [file.stat().st_size for file in (tmp_path / "export").glob("part-*")]
    assert len(file_sizes) == 2 and sum(file_sizes) < 150_000 * 20
    assert (
        documents.read_numbered_lines(spark, str(tmp_path / "export")).count()
        == 150_000
    )
