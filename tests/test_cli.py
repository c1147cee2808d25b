"""The command-line entry point parses parameters and writes a job's result."""

import os
import tempfile

from logweave.__main__ import _params, main
from tests.conftest import data_dir


def test_parameters_parse_numbers_lists_and_nesting():
    assert _params(["n=3", "p=0.5", "name=x", "countries[]=CN,US", "params.city[]=", "params.version[]=1.0"]) == {
        "n": 3, "p": 0.5, "name": "x", "countries": ["CN", "US"], "params": {"city": [], "version": ["1.0"]}
    }


def test_cli_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(), "top")
    main(["search.top_keywords_overall", data_dir("sf0.001"), "n=4", "--out", out])
    assert spark.read.parquet(out).count() == 4
