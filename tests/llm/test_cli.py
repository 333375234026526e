import pyarrow.parquet as pq
import pytest

from fleetmetrics.llm.cli import REPORTS, main
from fleetmetrics.llm.warc import read_index


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.split())


def test_writes_report_and_archives(spark, corpus_dir, tmp_path):
    archive_dir = f"{tmp_path}/archives"
    report_dir = f"{tmp_path}/report"
    main(["archived_pages", corpus_dir, report_dir, "--archives", archive_dir], spark)
    n_pages = pq.read_table(f"{corpus_dir}/pages.parquet").num_rows
    assert (
        pq.read_table(report_dir).num_rows
        == read_index(spark, archive_dir).count()
        == n_pages
    )


def test_rejects_option_for_another_report(capsys):
    with pytest.raises(SystemExit):
        main(["token_totals", "corpus", "report", "--archives", "archives"])
    assert "does not apply" in capsys.readouterr().err
