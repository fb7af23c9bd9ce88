from chalkline.llm import __main__ as command_line
from tests.support.tables import read_rows


def test_writes_report_to_printed_path(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda _name: spark)
    command_line.main(["archive_round_trip", sample_dir, str(tmp_path)])
    report_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert report_df.count() == len(read_rows(sample_dir, "pages"))
