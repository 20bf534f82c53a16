"""Package-level checks: the command line and module boundaries."""

import ast
import pathlib

import hydroroll
from hydroroll.__main__ import job_names, main

ROOT = pathlib.Path(hydroroll.__file__).parent


def test_command_line_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert out == job_names() and "state_annual_from_rates" in out
