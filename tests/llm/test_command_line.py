from playtally.llm.__main__ import main


def test_prints_query_result_or_writes_parquet(spark, data_root, tmp_path, capsys):
    argv = ["benchmark_leaks", f"{data_root}/sf0.001"]
    main(argv, spark)
    main([*argv, "--output", f"{tmp_path}/out"], spark)
    assert "passages_found" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
