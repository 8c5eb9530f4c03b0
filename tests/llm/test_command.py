import pytest

from tableferry.llm.__main__ import COMMAND
from tests.llm.corpora import create_texts_df


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        COMMAND.run(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    for name, job in COMMAND.jobs.items():
        assert f"{name} {job.__doc__.splitlines()[0]}" in help_text


def test_job_writes_result_to_output_path(spark, tmp_path):
    # Dummy password used only for this test.
    docs_df = create_texts_df(spark, ["password=swordfish", None])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    COMMAND.run(
        ["leaked_secrets", str(tmp_path), "--output", str(tmp_path / "found")], spark
    )
    result_df = spark.read.parquet(str(tmp_path / "found")).select("doc_id", "spans")
    assert dict(result_df.collect()) == {0: "assign:0:18", 1: ""}
