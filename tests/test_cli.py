"""The command line runs the cleaning job and exports a report."""

import glob

from tidyrates.__main__ import main


def test_clean_and_report(spark, small_dir, scratch, capsys):
    main(["clean", small_dir, "--out", f"{scratch}/clean"])
    printed = capsys.readouterr().out
    assert '"cleaned"' in printed and "prepared" in printed
    main(["report", small_dir, "annual_change_report", "--out", f"{scratch}/report", "--as-of", "2024-07-12"])
    exports = glob.glob(f"{scratch}/report/*/export/*.csv")
    assert exports
    with open(exports[0]) as f:
        header = f.readline().rstrip("\n").split("\t")
    assert header[:3] == ["source_id", "currency", "rate_year"]
