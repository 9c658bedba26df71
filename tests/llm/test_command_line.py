from bureaumill.llm.__main__ import main
from tests.llm.corpus import read_table_rows


def test_writes_query_result_to_output_path(spark, tiny_dir, target):
    main(["shuffled_shards", tiny_dir, "--output", target])
    assert spark.read.parquet(target).count() == len(
        read_table_rows(tiny_dir, "documents")
    )
