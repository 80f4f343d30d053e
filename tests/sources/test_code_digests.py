"""Test that the digest changes exactly when a job's code or its transitive imports change."""

import importlib
import sys
from functools import partial

import pytest

from airside.sources import code_digests
from airside.sources.code_digests import code_digest

MODULES = {
    "__init__": "",
    "job": "import json\nfrom sample_jobs.rules import LIMIT\n\ndef run():\n    return LIMIT\n",
    "rules": "from . import units\n\nLIMIT = 5 * units.HUNDRED\n",
    "units": "import sample_jobs.rules\n\nHUNDRED = 100\n",
    "other": "VALUE = 1\n",
}


@pytest.fixture
def digest_with(tmp_path_factory, monkeypatch):
    """Install the package with module overrides and hash its job as a fresh process would."""

    def compute_digest(**overrides):
        package_dir = tmp_path_factory.mktemp("site") / "sample_jobs"
        package_dir.mkdir()
        for name, source in (MODULES | overrides).items():
            (package_dir / f"{name}.py").write_text(source)
        monkeypatch.syspath_prepend(package_dir.parent)
        importlib.import_module("sample_jobs.other")
        digest = code_digest(partial(importlib.import_module("sample_jobs.job").run))
        for name in [name for name in sys.modules if name.startswith("sample_jobs")]:
            del sys.modules[name]
        code_digests._compute_module_digest.cache_clear()
        code_digests._read.cache_clear()
        return digest

    return compute_digest


@pytest.mark.parametrize("module", ["job", "rules", "units"])
def test_digest_changes_with_job_or_transitive_imports(digest_with, module):
    assert (
        digest_with(**{module: MODULES[module] + "LIMIT = HUNDRED = 7\n"})
        != digest_with()
    )


def test_digest_ignores_comments_docstrings_formatting_and_unrelated_modules(
    digest_with,
):
    units = (
        '"""Units."""\nimport sample_jobs.rules\n# Ten tens.\nHUNDRED = (\n    100\n)\n'
    )
    assert digest_with(units=units, other="VALUE = 2\n") == digest_with()


def test_digest_supports_code_without_source_file():
    assert len(code_digest(len)) == 16
