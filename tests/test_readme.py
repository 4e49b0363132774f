"""Test that the README examples run and that its job list is complete."""

from __future__ import annotations

import re
from pathlib import Path

from emberline.cli import JOBS

README = (Path(__file__).resolve().parents[1] / "README.md").read_text()


def test_examples_return_non_empty_results(spark, fleet):
    namespace = {"spark": spark, "data_dir": fleet}
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert not any(
        namespace[name].isEmpty()
        for name in ("peaks", "sessions", "sums", "statuses", "matches", "late")
    )


def test_every_job_is_listed():
    assert all(f"`{job.__name__.replace('_', '-')}`" in README for job in JOBS)
