from cardrisk.llm.__main__ import main
from tests.llm.corpus import read_parquet_rows


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    main(["mix_sources", tiny_dir, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_parquet_rows(tiny_dir, "documents")
    )
