"""``python -m songlake JSON_FOLDER REPORT_FOLDER``: write the three reports."""

from __future__ import annotations

import argparse

from songlake.plans.report_jobs import run_csv_reports
from songlake.session import build_session
from songlake.sources.json_docs import read_song_docs


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="songlake", description="Report on a folder of JSON song files.")
    parser.add_argument("songs", help="folder of JSON song files")
    parser.add_argument("reports", help="folder that gets the reports")
    chosen = parser.parse_args(args)
    for name, path in run_csv_reports(read_song_docs(build_session(), chosen.songs), chosen.reports).items():
        print(name, path)


if __name__ == "__main__":
    main()
