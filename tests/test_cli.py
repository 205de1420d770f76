"""Tests for the command-line interface."""

import pytest

from barloom import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(cli.jobs()) <= set(help_tokens)
