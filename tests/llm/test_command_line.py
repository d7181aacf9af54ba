from citydesk.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, smallest_tables_dir, tmp_path):
    main(
        [
            "license_report",
            f"--tables={smallest_tables_dir}",
            f"--output={tmp_path}/report",
        ]
    )
    documents = spark.read.parquet(f"{smallest_tables_dir}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/report").count() == documents.count()
