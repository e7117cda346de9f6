"""Tests for writing CSV files to many small partition directories."""

from pathlib import Path

from haulbook.sources.text_files import write_csv_folders, write_text
from tests.support import make_df


def test_task_writer_matches_spark_csv_bytes_without_extra_files(spark, tmp_path):
    def read_partition_files(output_dir: Path, pattern: str) -> list[tuple[str, bytes]]:
        return [
            (file.parent.name, file.read_bytes())
            for file in sorted(output_dir.glob(f"shelf=*/{pattern}"))
        ]

    texts = [
        None,
        "",
        " padded ",
        "#1",
        "a/b\\c",
        'Say "hi", twice\r\nplease\n',
        "Ёлки 😀",
        "n" * 5000,
    ]
    rows = [(text, n % 3, "0987-06-05", "-0.10", text) for n, text in enumerate(texts)]
    df = make_df(
        spark,
        "first string, shelf bigint, day date, tons decimal(10,2), last string",
        rows,
    )
    sorted_df = df.repartition(2, "shelf").sortWithinPartitions("shelf", "first")
    write_text(sorted_df, str(tmp_path / "by spark"), partition_by=["shelf"])
    write_csv_folders(sorted_df, str(tmp_path / "by tasks 100%"), ["shelf"])
    assert (
        read_partition_files(tmp_path / "by tasks 100%", "*")
        == read_partition_files(tmp_path / "by spark", "*.csv")
        != []
    )
