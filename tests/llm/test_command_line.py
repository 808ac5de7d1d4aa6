from holdfast.llm import __main__ as command_line
from tests.llm import corpus


def test_command_writes_result_to_output_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    source = corpus.write_corpus(tmp_path, documents=[(1, "the cat sat.")])
    command_line.main(
        ["count-tokens", f"--source={source}", f"--output-path={tmp_path}/counts"]
    )
    assert spark.read.parquet(f"{tmp_path}/counts").collect() == [(1, 4, 4, 0)]
